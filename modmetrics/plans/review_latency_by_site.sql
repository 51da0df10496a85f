-- Exact lower percentiles of review latency in minutes per site on local day {d}.
WITH v AS (
    SELECT DISTINCT ad_id, site_code, moderator_decision_timestamp, date_diff_min FROM {sql:hit_facts}
    WHERE date_diff_min IS NOT NULL
),
m AS (SELECT site_code, CAST(date_diff_min AS BIGINT) AS minutes FROM v),
ranked AS (
    SELECT site_code, minutes, row_number() OVER (PARTITION BY site_code ORDER BY minutes) AS rk, count(*) OVER (PARTITION BY site_code) AS n
    FROM m
)
SELECT site_code, CAST(max(n) AS BIGINT) AS reviews,
       min(minutes) FILTER (WHERE rk * 100 >= n * 50) AS p50,
       min(minutes) FILTER (WHERE rk * 100 >= n * 90) AS p90,
       min(minutes) FILTER (WHERE rk * 100 >= n * 99) AS p99,
       max(minutes) AS max_minutes, avg(minutes) AS mean_minutes
FROM ranked GROUP BY 1
