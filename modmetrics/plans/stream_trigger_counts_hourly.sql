-- Hourly UTC windows of filter hits and distinct ads per raw site and filter id; rows loaded
-- more than two days after the UTC date of their instant are ignored.
WITH t AS (
    SELECT site_code, ad_id, matches, year, month, day,
           try_strptime(replace(substr(received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS tu
    FROM decisions WHERE source = 'ad-filters'
),
ok AS (
    SELECT * FROM t
    WHERE tu IS NOT NULL AND date_diff('day', CAST(tu AS DATE), CAST(year || '-' || month || '-' || day AS DATE)) <= 2
),
hits AS (
    SELECT site_code, ad_id, date_trunc('hour', tu) AS window_start,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS filter_id
    FROM ok
)
SELECT site_code, filter_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS hits, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads
FROM hits GROUP BY 1, 2, 3
