-- The filter catalogue through load day {d}: every filter version with its first token, times, count and sites.
WITH tok AS (
    SELECT site_code, try_strptime(replace(substr(received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS t,
           unnest(TRY_CAST(CASE WHEN json_valid(matches) THEN CAST(matches AS JSON) END AS VARCHAR[])) AS token
    FROM decisions
    WHERE source = 'ad-filters' AND CAST(year || '-' || month || '-' || day AS DATE) <= DATE '{d}'
),
f AS (
    SELECT *, string_split(token, '|')[1] AS filter_id, string_split(token, '|')[2] AS filter_version FROM tok
),
g AS (
    SELECT filter_id, filter_version,
           coalesce(arg_min(token, (t, token)) FILTER (WHERE t IS NOT NULL), min(token)) AS first_token,
           min(t) AS first_seen_utc, max(t) AS last_seen_utc, count(*) AS triggers,
           list_sort(list_distinct(list(site_code))) AS sites
    FROM f WHERE filter_id IS NOT NULL AND filter_version IS NOT NULL GROUP BY 1, 2
)
SELECT filter_id, filter_version, string_split(first_token, '|')[3] AS filter_body,
       string_split(first_token, '|')[4] AS filter_default_decision, first_seen_utc, last_seen_utc,
       CAST(triggers AS BIGINT) AS triggers, sites
FROM g
