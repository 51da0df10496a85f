-- Rows of load day {d} of each log by their first failing check, exact repeats of valid rows apart.
WITH zones(site) AS (VALUES ('bg'), ('kz'), ('pl'), ('pt'), ('ro'), ('ua'), ('uz')),
dec AS (
    SELECT *,
           CASE WHEN ad_id IS NULL THEN 'null_ad_id'
                WHEN site_code IS NULL OR site_code NOT IN (SELECT site FROM zones) THEN 'unknown_site'
                WHEN received IS NULL OR NOT regexp_matches(received, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                     OR try_strptime(substr(received, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NULL THEN 'bad_time'
                WHEN matches IS NOT NULL AND NOT (json_valid(matches) AND json_type(matches) = 'ARRAY'
                     AND coalesce(list_bool_and(list_transform(CAST(matches AS JSON[]), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true))
                     THEN 'bad_json'
                ELSE 'valid' END AS reason
    FROM decisions WHERE CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
),
deq AS (
    SELECT *,
           CASE WHEN ad_id IS NULL THEN 'null_ad_id'
                WHEN site_code IS NULL OR site_code NOT IN (SELECT site FROM zones) THEN 'unknown_site'
                ELSE 'valid' END AS reason
    FROM dequeued WHERE CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
),
ver AS (
    SELECT *,
           CASE WHEN ad_id IS NULL THEN 'null_ad_id'
                WHEN site_code IS NULL OR site_code NOT IN (SELECT site FROM zones) THEN 'unknown_site'
                WHEN (matches IS NOT NULL AND NOT (json_valid(matches) AND json_type(matches) = 'ARRAY'
                      AND coalesce(list_bool_and(list_transform(CAST(matches AS JSON[]), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true)))
                     OR (rules IS NOT NULL AND NOT json_valid(rules))
                     OR (other_verdicts IS NOT NULL AND NOT json_valid(other_verdicts)) THEN 'bad_json'
                ELSE 'valid' END AS reason
    FROM verdicts WHERE CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
),
tagged AS (
    SELECT 'decisions' AS table_name,
           CASE WHEN reason = 'valid' AND row_number() OVER (PARTITION BY ad_id, site_code, source, decision, category, received, matches, year, month, day ORDER BY 1) > 1
                THEN 'duplicate' ELSE reason END AS reason
    FROM dec
    UNION ALL
    SELECT 'dequeued',
           CASE WHEN reason = 'valid' AND row_number() OVER (PARTITION BY ad_id, site_code, decision, received_ts, year, month, day ORDER BY 1) > 1
                THEN 'duplicate' ELSE reason END
    FROM deq
    UNION ALL
    SELECT 'verdicts',
           CASE WHEN reason = 'valid' AND row_number() OVER (PARTITION BY ad_id, site_code, source, verdict_type, matches, rules, other_verdicts, year, month, day ORDER BY 1) > 1
                THEN 'duplicate' ELSE reason END
    FROM ver
)
SELECT table_name, reason, CAST(count(*) AS BIGINT) AS row_count FROM tagged GROUP BY 1, 2
