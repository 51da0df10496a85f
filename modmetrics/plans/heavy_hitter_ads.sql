-- The five ads with the most filter triggers per site and load day, with their share.
WITH per_ad AS (
    SELECT site_code, year, month, day, ad_id, count(*) AS triggers
    FROM decisions WHERE source = 'ad-filters' AND ad_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
),
totals AS (
    SELECT site_code, year, month, day, count(*) AS total FROM decisions WHERE source = 'ad-filters' GROUP BY 1, 2, 3, 4
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site_code, year, month, day ORDER BY triggers DESC, ad_id ASC) AS rn
    FROM per_ad
)
SELECT r.site_code, r.year, r.month, r.day, CAST(r.rn AS INTEGER) AS rank_in_group, r.ad_id,
       CAST(r.triggers AS BIGINT) AS triggers, r.triggers / t.total AS share
FROM ranked r JOIN totals t
  ON r.site_code IS NOT DISTINCT FROM t.site_code AND r.year = t.year AND r.month = t.month AND r.day = t.day
WHERE r.rn <= 5
