-- Every token of the filter triggers loaded on {d} and the day before, split into four fields.
WITH t AS (
    SELECT ad_id, site_code, filter_decision, trigger_utc, unnest(filters) AS token FROM {sql:filter_triggers}
)
SELECT ad_id, site_code, filter_decision, trigger_utc,
       string_split(token, '|')[1] AS filter_id, string_split(token, '|')[2] AS filter_version,
       string_split(token, '|')[3] AS filter_body, string_split(token, '|')[4] AS filter_default_decision
FROM t
