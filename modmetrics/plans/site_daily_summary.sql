-- One line per site for local day {d}: triggers, auto-rejects, reviews by outcome and distinct ads.
WITH ev AS (
    SELECT site_code, ad_id, 'trigger' AS kind, filter_decision AS outcome FROM {sql:filter_triggers}
    WHERE site_code IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz') AND CAST(trigger_local AS DATE) = DATE '{d}'
    UNION ALL
    SELECT site_code, ad_id, 'review', moderator_decision FROM {sql:moderator_reviews}
    WHERE site_code IN ('bg', 'kz', 'pl', 'pt', 'ro', 'ua', 'uz') AND CAST(review_local AS DATE) = DATE '{d}'
)
SELECT site_code,
       CAST(count(*) FILTER (WHERE kind = 'trigger') AS BIGINT) AS triggers,
       CAST(count(*) FILTER (WHERE kind = 'trigger' AND outcome = 'reject') AS BIGINT) AS auto_rejects,
       CAST(count(*) FILTER (WHERE kind = 'review') AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE kind = 'review' AND outcome = 'accept') AS BIGINT) AS accepts,
       CAST(count(*) FILTER (WHERE kind = 'review' AND outcome = 'edit') AS BIGINT) AS edits,
       CAST(count(*) FILTER (WHERE kind = 'review' AND outcome = 'reject') AS BIGINT) AS rejects,
       CAST(count(DISTINCT ad_id) AS BIGINT) AS ads
FROM ev GROUP BY 1
