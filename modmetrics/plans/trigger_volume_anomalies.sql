-- Site-days whose filter-trigger count departs by more than three standard deviations from the previous 14 days.
WITH rows_ AS (
    SELECT site_code, CAST(year || '-' || month || '-' || day AS DATE) AS load_date FROM decisions WHERE source = 'ad-filters'
),
daily AS (SELECT site_code, load_date, count(*) AS n FROM rows_ GROUP BY 1, 2),
bounds AS (SELECT min(CAST(year || '-' || month || '-' || day AS DATE)) AS lo, max(CAST(year || '-' || month || '-' || day AS DATE)) AS hi FROM decisions),
grid AS (
    SELECT s.site_code, CAST(g.generate_series AS DATE) AS load_date
    FROM (SELECT DISTINCT site_code FROM rows_) s, bounds b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g
),
dense AS (
    SELECT g.site_code, g.load_date, coalesce(d.n, 0) AS n
    FROM grid g LEFT JOIN daily d ON g.site_code IS NOT DISTINCT FROM d.site_code AND g.load_date = d.load_date
),
stats AS (
    SELECT site_code, load_date, n,
           avg(n) OVER w AS mean_14, stddev_samp(n) OVER w AS std_14,
           row_number() OVER (PARTITION BY site_code ORDER BY load_date) AS pos
    FROM dense
    WINDOW w AS (PARTITION BY site_code ORDER BY load_date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT site_code, load_date, CAST(n AS BIGINT) AS n, mean_14, std_14,
       CASE WHEN std_14 <> 0 THEN (n - mean_14) / std_14 END AS z,
       coalesce(abs(CASE WHEN std_14 <> 0 THEN (n - mean_14) / std_14 END) > 3, false) AS anomaly
FROM stats WHERE pos > 14
