-- Exact Jaccard overlap of the ad sets of filter pairs over the seven load days ending on {d}.
WITH fa AS (
    SELECT DISTINCT string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS fid,
           ad_id, site_code
    FROM decisions
    WHERE source = 'ad-filters' AND ad_id IS NOT NULL AND site_code IS NOT NULL
      AND CAST(year || '-' || month || '-' || day AS DATE) BETWEEN DATE '{d}' - 6 AND DATE '{d}'
),
f AS (SELECT * FROM fa WHERE fid IS NOT NULL),
sizes AS (SELECT fid, count(*) AS n FROM f GROUP BY 1),
shared AS (
    SELECT a.fid AS filter_a, b.fid AS filter_b, count(*) AS shared
    FROM f a JOIN f b ON a.ad_id = b.ad_id AND a.site_code = b.site_code AND a.fid < b.fid GROUP BY 1, 2
)
SELECT s.filter_a, s.filter_b, CAST(x.n AS BIGINT) AS ads_a, CAST(y.n AS BIGINT) AS ads_b, CAST(s.shared AS BIGINT) AS shared,
       s.shared / (x.n + y.n - s.shared) AS jaccard
FROM shared s JOIN sizes x ON x.fid = s.filter_a JOIN sizes y ON y.fid = s.filter_b
