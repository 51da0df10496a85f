-- Filters with hits in the seven load days before {d} but none on {d}.
WITH hits AS (
    SELECT CAST(year || '-' || month || '-' || day AS DATE) AS load_day,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS filter_id
    FROM decisions
    WHERE source = 'ad-filters'
      AND CAST(year || '-' || month || '-' || day AS DATE) BETWEEN DATE '{d}' - 7 AND DATE '{d}'
)
SELECT filter_id, CAST(count(*) FILTER (WHERE load_day < DATE '{d}') AS BIGINT) AS hits_prev7,
       max(load_day) FILTER (WHERE load_day < DATE '{d}') AS last_load_day
FROM hits WHERE filter_id IS NOT NULL
GROUP BY 1
HAVING count(*) FILTER (WHERE load_day < DATE '{d}') > 0 AND count(*) FILTER (WHERE load_day = DATE '{d}') = 0
