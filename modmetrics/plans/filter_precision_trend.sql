-- Moderator-confirmed precision per filter version and local day over the seven run dates
-- ending on {d}, with a Wilson lower bound (z = 1.96).
WITH facts AS (
    SELECT * FROM {sql:hit_facts@-6}
    UNION ALL SELECT * FROM {sql:hit_facts@-5}
    UNION ALL SELECT * FROM {sql:hit_facts@-4}
    UNION ALL SELECT * FROM {sql:hit_facts@-3}
    UNION ALL SELECT * FROM {sql:hit_facts@-2}
    UNION ALL SELECT * FROM {sql:hit_facts@-1}
    UNION ALL SELECT * FROM {sql:hit_facts}
),
agg AS (
    SELECT site_code, filter_id, filter_version, year, month, day, count(*) AS reviewed,
           count(*) FILTER (WHERE moderator_decision = 'reject') AS confirmed
    FROM facts WHERE moderator_decision IN ('accept', 'edit', 'reject') GROUP BY 1, 2, 3, 4, 5, 6
)
SELECT site_code, filter_id, filter_version, year, month, day,
       CAST(reviewed AS BIGINT) AS reviewed, CAST(confirmed AS BIGINT) AS confirmed,
       confirmed / reviewed AS confirmed_share,
       (confirmed / reviewed + 1.96 * 1.96 / (2 * reviewed)
        - 1.96 * sqrt((confirmed / reviewed) * (1 - confirmed / reviewed) / reviewed + 1.96 * 1.96 / (4 * reviewed * reviewed)))
       / (1 + 1.96 * 1.96 / reviewed) AS wilson_low
FROM agg
