-- How often two filters match in the same trigger row on load day {d}.
WITH r AS (
    SELECT row_number() OVER () AS rid, ad_id, site_code, matches FROM decisions
    WHERE source = 'ad-filters' AND CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
),
ids AS (
    SELECT DISTINCT rid, ad_id, site_code,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS fid
    FROM r
),
pairs AS (
    SELECT a.rid, a.ad_id, a.site_code, a.fid AS filter_a, b.fid AS filter_b
    FROM ids a JOIN ids b ON a.rid = b.rid AND a.fid < b.fid
)
SELECT filter_a, filter_b, CAST(count(*) AS BIGINT) AS triggers,
       CAST(count(DISTINCT CASE WHEN ad_id IS NOT NULL AND site_code IS NOT NULL THEN (ad_id, site_code) END) AS BIGINT) AS ads
FROM pairs GROUP BY 1, 2
