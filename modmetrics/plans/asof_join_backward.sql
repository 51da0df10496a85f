-- Each distinct review of local day {d} with the latest strictly earlier premoderate or
-- postmoderate trigger of its ad (load days {d} and the day before), as join-then-rank.
WITH zones(site, zone) AS (
    VALUES ('bg', 'Europe/Sofia'), ('kz', 'Asia/Almaty'), ('pl', 'Europe/Warsaw'),
           ('pt', 'Europe/Lisbon'), ('ro', 'Europe/Bucharest'), ('ua', 'Europe/Kiev'),
           ('uz', 'Asia/Tashkent')
),
trig AS (
    SELECT d.ad_id, d.site_code, d.decision AS filter_decision, d.matches,
           CAST(CAST(d.matches AS JSON) AS VARCHAR[]) AS filters,
           try_strptime(replace(substr(d.received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS trigger_utc
    FROM decisions d
    WHERE d.source = 'ad-filters'
      AND CAST(d.year || '-' || d.month || '-' || d.day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}'
),
trig_local AS (
    SELECT t.*, timezone(z.zone, timezone('UTC', t.trigger_utc)) AS trigger_local
    FROM trig t JOIN zones z ON t.site_code = z.site
    WHERE t.trigger_utc IS NOT NULL
),
rev AS (
    SELECT CAST(q.ad_id AS VARCHAR) AS ad_id, q.site_code, q.received_ts AS review_utc,
           min(q.decision) AS moderator_decision,
           any_value(timezone(z.zone, timezone('UTC', q.received_ts))) AS review_local
    FROM dequeued q JOIN zones z ON q.site_code = z.site
    WHERE q.decision IN ('accept', 'edit', 'reject')
      AND q.ad_id IS NOT NULL AND q.received_ts IS NOT NULL
      AND CAST(q.year || '-' || q.month || '-' || q.day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}'
      AND CAST(timezone(z.zone, timezone('UTC', q.received_ts)) AS DATE) = DATE '{d}'
    GROUP BY 1, 2, 3
),
ranked AS (
    SELECT r.*, t.filter_decision, t.filters, t.trigger_utc, t.trigger_local,
           row_number() OVER (
               PARTITION BY r.ad_id, r.site_code, r.review_utc
               ORDER BY t.trigger_utc DESC, t.filter_decision DESC NULLS LAST, t.matches DESC NULLS LAST
           ) AS rn
    FROM rev r JOIN trig_local t
      ON r.ad_id = t.ad_id AND r.site_code = t.site_code AND t.trigger_utc < r.review_utc
    WHERE t.filter_decision IN ('premoderate', 'postmoderate')
)
SELECT ad_id, site_code, review_utc, moderator_decision, trigger_utc, filter_decision, filters,
       trigger_local, review_local
FROM ranked WHERE rn = 1
