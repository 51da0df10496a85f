-- Raw site codes per log, whether they are known, and what trimming and lower-casing recovers.
WITH codes AS (
    SELECT 'decisions' AS table_name, site_code FROM decisions
    UNION ALL SELECT 'dequeued', site_code FROM dequeued
    UNION ALL SELECT 'verdicts', site_code FROM verdicts
)
SELECT table_name, site_code, CAST(count(*) AS BIGINT) AS row_count,
       coalesce(site_code IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz'), false) AS is_known,
       lower(trim(site_code)) AS normalized_site,
       coalesce(lower(trim(site_code)) IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz'), false) AS normalized_known
FROM codes GROUP BY 1, 2
