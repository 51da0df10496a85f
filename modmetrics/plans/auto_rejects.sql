-- Reject triggers whose site-local date is {d}.
SELECT ad_id, site_code, filters, trigger_local, CAST(hour(trigger_local) AS VARCHAR) AS hours
FROM {sql:filter_triggers}
WHERE filter_decision = 'reject' AND CAST(trigger_local AS DATE) = DATE '{d}'
