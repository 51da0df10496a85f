-- Ten-minute UTC windows in which one filter auto-rejected at least 20 distinct ads on a raw site.
WITH t AS (
    SELECT site_code, ad_id, matches, year, month, day,
           try_strptime(replace(substr(received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS tu
    FROM decisions WHERE source = 'ad-filters' AND decision = 'reject'
),
ok AS (
    SELECT * FROM t
    WHERE tu IS NOT NULL AND date_diff('day', CAST(tu AS DATE), CAST(year || '-' || month || '-' || day AS DATE)) <= 2
),
hits AS (
    SELECT site_code, ad_id, time_bucket(INTERVAL 10 MINUTE, tu) AS window_start,
           string_split(unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])), '|')[1] AS filter_id
    FROM ok
)
SELECT site_code, filter_id, window_start, CAST(count(DISTINCT ad_id) AS BIGINT) AS ads
FROM hits GROUP BY 1, 2, 3 HAVING count(DISTINCT ad_id) >= 20
