-- Ads and hits each filter version auto-rejected on local day {d}, by site and local hour.
SELECT site_code, filter_id, filter_version, hours,
       CAST(count(DISTINCT ad_id) AS BIGINT) AS ads, CAST(count(*) AS BIGINT) AS hits
FROM {sql:hit_facts} WHERE moderator_decision = 'autoreject' GROUP BY 1, 2, 3, 4
