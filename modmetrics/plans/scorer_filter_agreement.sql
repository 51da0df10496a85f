-- For ads moderation rejected on {d}: flagged by the filters, the scorer, both or neither.
WITH rejected AS (
    SELECT DISTINCT ad_id, site_code FROM decisions
    WHERE decision = 'reject' AND category = 'default' AND ad_id IS NOT NULL AND site_code IS NOT NULL
      AND CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
),
marks AS (
    SELECT r.site_code,
           EXISTS (SELECT 1 FROM verdicts v WHERE v.ad_id = r.ad_id AND v.site_code = r.site_code
                   AND v.source = 'ad-filters'
                   AND CAST(v.year || '-' || v.month || '-' || v.day AS DATE) = DATE '{d}') AS f,
           EXISTS (SELECT 1 FROM verdicts v WHERE v.ad_id = r.ad_id AND v.site_code = r.site_code
                   AND v.source = 'ad-scorer' AND v.verdict_type IN ('ad.verdict.reject', 'ad.verdict.premoderate')
                   AND CAST(v.year || '-' || v.month || '-' || v.day AS DATE) = DATE '{d}') AS s
    FROM rejected r
)
SELECT site_code,
       CAST(count(*) AS BIGINT) AS rejected_ads,
       CAST(count(*) FILTER (WHERE f AND NOT s) AS BIGINT) AS filters_only,
       CAST(count(*) FILTER (WHERE s AND NOT f) AS BIGINT) AS scorer_only,
       CAST(count(*) FILTER (WHERE f AND s) AS BIGINT) AS both,
       CAST(count(*) FILTER (WHERE NOT f AND NOT s) AS BIGINT) AS neither
FROM marks GROUP BY 1
