-- Share of reviews slower than an hour per site, local day and hour, over the seven run dates ending on {d}.
WITH facts AS (
    SELECT * FROM {sql:hit_facts@-6}
    UNION ALL SELECT * FROM {sql:hit_facts@-5}
    UNION ALL SELECT * FROM {sql:hit_facts@-4}
    UNION ALL SELECT * FROM {sql:hit_facts@-3}
    UNION ALL SELECT * FROM {sql:hit_facts@-2}
    UNION ALL SELECT * FROM {sql:hit_facts@-1}
    UNION ALL SELECT * FROM {sql:hit_facts}
),
v AS (
    SELECT DISTINCT ad_id, site_code, moderator_decision_timestamp, date_diff_min, hours, year, month, day
    FROM facts WHERE date_diff_min IS NOT NULL
)
SELECT site_code, year, month, day, hours, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE CAST(date_diff_min AS BIGINT) > 60) AS BIGINT) AS breaches,
       count(*) FILTER (WHERE CAST(date_diff_min AS BIGINT) > 60) / count(*) AS breach_share
FROM v GROUP BY 1, 2, 3, 4, 5
