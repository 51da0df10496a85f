-- The five latest accepted hits per site, filter id and version over the hit
-- facts of {d} and the two days before.
WITH facts AS (
    SELECT * FROM {sql:hit_facts@-2}
    UNION ALL SELECT * FROM {sql:hit_facts@-1}
    UNION ALL SELECT * FROM {sql:hit_facts}
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY site_code, filter_id, filter_version
        ORDER BY trigger_timestamp DESC NULLS LAST, filter_body ASC NULLS LAST,
                 filter_default_decision ASC NULLS LAST, moderator_decision ASC NULLS LAST,
                 filter_decision ASC NULLS LAST, ad_id ASC NULLS LAST, hours ASC NULLS LAST,
                 year ASC NULLS LAST, month ASC NULLS LAST, day ASC NULLS LAST) AS rn
    FROM facts
    WHERE moderator_decision = 'accept' AND filter_decision <> 'reject'
)
SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision,
       moderator_decision, filter_decision, trigger_timestamp, ad_id, hours, year, month, day
FROM ranked WHERE rn <= 5
