-- Reviews on local day {d} with no earlier premoderate or postmoderate trigger in the look-back, per site.
WITH r AS (
    SELECT DISTINCT ad_id, site_code, review_utc FROM {sql:moderator_reviews}
    WHERE site_code IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz') AND CAST(review_local AS DATE) = DATE '{d}'
),
t AS (SELECT * FROM {sql:filter_triggers} WHERE filter_decision IN ('premoderate', 'postmoderate')),
m AS (
    SELECT r.site_code, EXISTS (SELECT 1 FROM t WHERE t.ad_id = r.ad_id AND t.site_code = r.site_code AND t.trigger_utc < r.review_utc) AS matched
    FROM r
)
SELECT site_code, CAST(count(*) AS BIGINT) AS reviews, CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS matched,
       CAST(count(*) FILTER (WHERE NOT matched) AS BIGINT) AS orphans,
       count(*) FILTER (WHERE NOT matched) / count(*) AS orphan_share
FROM m GROUP BY 1
