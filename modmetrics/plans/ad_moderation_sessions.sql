-- Activity sessions of every ad: events more than 30 minutes apart start a new session.
WITH trig AS (
    SELECT DISTINCT * FROM decisions WHERE source = 'ad-filters'
),
ev AS (
    SELECT ad_id, site_code, try_strptime(replace(substr(received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS t,
           1 AS is_trigger, CAST(NULL AS VARCHAR) AS review
    FROM trig
    UNION ALL
    SELECT CAST(ad_id AS VARCHAR), site_code, received_ts, 0, decision FROM (SELECT DISTINCT * FROM dequeued)
),
ok AS (SELECT * FROM ev WHERE ad_id IS NOT NULL AND site_code IS NOT NULL AND t IS NOT NULL),
inst AS (SELECT DISTINCT ad_id, site_code, t FROM ok),
flagged AS (
    SELECT *, CASE WHEN lag(t) OVER (PARTITION BY ad_id, site_code ORDER BY t) IS NULL
                     OR t - lag(t) OVER (PARTITION BY ad_id, site_code ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
    FROM inst
),
numbered AS (
    SELECT ad_id, site_code, t, max(CASE WHEN st = 1 THEN t END) OVER (PARTITION BY ad_id, site_code ORDER BY t) AS session_start
    FROM flagged
)
SELECT o.ad_id, o.site_code, n.session_start, max(o.t) AS session_end,
       CAST(sum(o.is_trigger) AS BIGINT) AS triggers, CAST(sum(1 - o.is_trigger) AS BIGINT) AS reviews,
       arg_max_null(o.review, (o.t, coalesce(o.review, ''))) FILTER (WHERE o.is_trigger = 0) AS last_review
FROM ok o JOIN numbered n ON o.ad_id = n.ad_id AND o.site_code = n.site_code AND o.t = n.t
GROUP BY 1, 2, 3
