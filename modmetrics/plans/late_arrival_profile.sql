-- Rows per log, load day and lag in days between the event and its load.
WITH lagged AS (
    SELECT 'decisions' AS table_name, year, month, day,
           CAST(date_diff('day', TRY_CAST(substr(received, 1, 10) AS DATE), CAST(year || '-' || month || '-' || day AS DATE)) AS INTEGER) AS lag_days
    FROM decisions
    UNION ALL
    SELECT 'dequeued', year, month, day,
           CAST(date_diff('day', CAST(received_ts AS DATE), CAST(year || '-' || month || '-' || day AS DATE)) AS INTEGER)
    FROM dequeued
)
SELECT table_name, year, month, day, lag_days, CAST(count(*) AS BIGINT) AS row_count FROM lagged GROUP BY 1, 2, 3, 4, 5
