-- Filters active on known sites on load day {d}, with the sites they fired on.
WITH hits AS (
    SELECT site_code,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS filter_id
    FROM decisions
    WHERE source = 'ad-filters' AND site_code IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz')
      AND CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
)
SELECT filter_id, list_sort(list_distinct(list(site_code))) AS sites,
       CAST(count(DISTINCT site_code) AS INTEGER) AS n_sites, CAST(count(*) AS BIGINT) AS hits
FROM hits WHERE filter_id IS NOT NULL GROUP BY 1
