-- Ads moderators rejected on at least three different UTC dates.
WITH rej AS (
    SELECT DISTINCT * FROM dequeued WHERE decision = 'reject' AND ad_id IS NOT NULL AND site_code IS NOT NULL
)
SELECT ad_id, site_code, CAST(count(DISTINCT CAST(received_ts AS DATE)) AS BIGINT) AS reject_days,
       CAST(count(*) AS BIGINT) AS rejects, min(received_ts) AS first_reject, max(received_ts) AS last_reject
FROM rej GROUP BY 1, 2 HAVING count(DISTINCT CAST(received_ts AS DATE)) >= 3
