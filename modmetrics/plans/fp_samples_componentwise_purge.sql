-- Snapshot table after daily snapshot runs for the seven dates ending on {d} with the
-- original purge, which compares year, month and day separately: a run's rows survive
-- unless a later run's date is at or after them in all three parts.
WITH runs AS (
    SELECT 0 AS k, * FROM {sql:fp_samples@-6}
    UNION ALL SELECT 1 AS k, * FROM {sql:fp_samples@-5}
    UNION ALL SELECT 2 AS k, * FROM {sql:fp_samples@-4}
    UNION ALL SELECT 3 AS k, * FROM {sql:fp_samples@-3}
    UNION ALL SELECT 4 AS k, * FROM {sql:fp_samples@-2}
    UNION ALL SELECT 5 AS k, * FROM {sql:fp_samples@-1}
    UNION ALL SELECT 6 AS k, * FROM {sql:fp_samples}
),
dates(k, r) AS (VALUES (0, DATE '{d}' - 6), (1, DATE '{d}' - 5), (2, DATE '{d}' - 4), (3, DATE '{d}' - 3), (4, DATE '{d}' - 2), (5, DATE '{d}' - 1), (6, DATE '{d}'))
SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision, moderator_decision,
       filter_decision, trigger_timestamp, ad_id, hours, year, month, day
FROM runs x
WHERE NOT EXISTS (
    SELECT 1 FROM dates s
    WHERE s.k > x.k AND x.year <= strftime(s.r, '%Y') AND x.month <= strftime(s.r, '%m') AND x.day <= strftime(s.r, '%d')
)
