-- The ten filters with the most hits per raw site code and load day.
WITH hits AS (
    SELECT site_code, year, month, day,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS filter_id
    FROM decisions WHERE source = 'ad-filters'
),
counted AS (
    SELECT site_code, year, month, day, filter_id, count(*) AS hits FROM hits WHERE filter_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_code, year, month, day ORDER BY hits DESC, filter_id ASC) AS rn FROM counted
)
SELECT site_code, year, month, day, CAST(rn AS INTEGER) AS rank_in_group, filter_id, CAST(hits AS BIGINT) AS hits
FROM ranked WHERE rn <= 10
