-- Daily hits per known site and filter on every local date of the log, with a trailing 7-day mean.
WITH zones(site, zone) AS (
    VALUES ('bg', 'Europe/Sofia'), ('kz', 'Asia/Almaty'), ('pl', 'Europe/Warsaw'),
           ('pt', 'Europe/Lisbon'), ('ro', 'Europe/Bucharest'), ('ua', 'Europe/Kiev'),
           ('uz', 'Asia/Tashkent')
),
t AS (
    SELECT d.site_code, d.matches,
           CAST(timezone(z.zone, timezone('UTC', try_strptime(replace(substr(d.received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'))) AS DATE) AS local_date
    FROM decisions d JOIN zones z ON d.site_code = z.site
    WHERE d.source = 'ad-filters'
),
hits AS (
    SELECT site_code, local_date,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS filter_id
    FROM t WHERE local_date IS NOT NULL
),
daily AS (SELECT site_code, filter_id, local_date, count(*) AS hits FROM hits GROUP BY 1, 2, 3),
bounds AS (SELECT min(local_date) AS lo, max(local_date) AS hi FROM daily),
grid AS (
    SELECT p.site_code, p.filter_id, CAST(g.generate_series AS DATE) AS local_date
    FROM (SELECT DISTINCT site_code, filter_id FROM daily) p, bounds b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g
),
dense AS (
    SELECT g.site_code, g.filter_id, g.local_date, coalesce(d.hits, 0) AS hits
    FROM grid g LEFT JOIN daily d
      ON g.site_code = d.site_code AND g.filter_id IS NOT DISTINCT FROM d.filter_id AND g.local_date = d.local_date
)
SELECT site_code, filter_id, local_date, CAST(hits AS BIGINT) AS hits,
       sum(hits) OVER (PARTITION BY site_code, filter_id ORDER BY local_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM dense
