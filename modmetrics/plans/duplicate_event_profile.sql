-- Exact repeated rows per log and load day.
WITH copies AS (
    SELECT 'decisions' AS table_name, year, month, day, count(*) AS c FROM decisions
    GROUP BY ad_id, site_code, source, decision, category, received, matches, year, month, day
    UNION ALL SELECT 'dequeued', year, month, day, count(*) FROM dequeued GROUP BY ad_id, site_code, decision, received_ts, year, month, day
    UNION ALL SELECT 'verdicts', year, month, day, count(*) FROM verdicts GROUP BY ad_id, site_code, source, verdict_type, matches, rules, other_verdicts, year, month, day
)
SELECT table_name, year, month, day, CAST(sum(c) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows, CAST(max(c) AS BIGINT) AS max_copies
FROM copies GROUP BY 1, 2, 3, 4
