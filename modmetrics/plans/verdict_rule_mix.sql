-- Rule engines named in the rules arrays of filter verdicts, per load day.
WITH v AS (
    SELECT year, month, day,
           TRY_CAST(CASE WHEN json_valid(rules) AND json_type(rules) = 'ARRAY' THEN CAST(rules AS JSON) END AS VARCHAR[]) AS arr
    FROM verdicts WHERE source = 'ad-filters'
),
r AS (
    SELECT year, month, day, unnest(list_distinct(arr)) AS rule FROM v WHERE arr IS NOT NULL
    UNION ALL
    SELECT year, month, day, NULL FROM v WHERE arr IS NULL
)
SELECT year, month, day, rule, CAST(count(*) AS BIGINT) AS verdicts, coalesce(rule <> 'ad-filters', false) AS counts_as_other
FROM r GROUP BY 1, 2, 3, 4
