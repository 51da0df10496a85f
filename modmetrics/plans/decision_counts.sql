-- Hit facts of {d} counted by site, token, both decisions, trigger second and hour.
SELECT site_code, filter_id, filter_version, filter_body, filter_default_decision,
       moderator_decision, filter_decision, trigger_timestamp, hours,
       CAST(count(ad_id) AS INTEGER) AS total_decisions, year, month, day
FROM {sql:hit_facts}
GROUP BY ALL
