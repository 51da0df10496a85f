-- Distinct ads waiting for review at the end of each UTC hour of {d}, per site.
WITH t AS (
    SELECT ad_id, site_code, try_strptime(replace(substr(received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS tu
    FROM decisions
    WHERE source = 'ad-filters' AND decision = 'premoderate' AND site_code IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz')
      AND CAST(year || '-' || month || '-' || day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}' + 2
),
r AS (
    SELECT CAST(ad_id AS VARCHAR) AS ad_id, site_code, received_ts FROM dequeued
    WHERE decision IN ('accept', 'edit', 'reject')
      AND CAST(year || '-' || month || '-' || day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}' + 2
),
hours AS (SELECT CAST(DATE '{d}' AS TIMESTAMP) + INTERVAL (k) HOUR AS h FROM range(1, 25) AS x(k)),
sites AS (SELECT DISTINCT site_code FROM t),
pending AS (
    SELECT t.site_code, hours.h, t.ad_id FROM t JOIN hours ON t.tu >= hours.h - INTERVAL 24 HOUR AND t.tu < hours.h
    WHERE NOT EXISTS (
        SELECT 1 FROM r WHERE r.ad_id = t.ad_id AND r.site_code = t.site_code AND r.received_ts > t.tu AND r.received_ts < hours.h
    )
)
SELECT s.site_code, hours.h AS hour_end_utc,
       CAST((SELECT count(DISTINCT p.ad_id) FROM pending p WHERE p.site_code = s.site_code AND p.h = hours.h) AS BIGINT) AS pending
FROM sites s, hours
