-- Filter triggers loaded on {d} and the day before, with UTC and site-local times.
WITH zones(site, zone) AS (
    VALUES ('bg', 'Europe/Sofia'), ('kz', 'Asia/Almaty'), ('pl', 'Europe/Warsaw'),
           ('pt', 'Europe/Lisbon'), ('ro', 'Europe/Bucharest'), ('ua', 'Europe/Kiev'),
           ('uz', 'Asia/Tashkent')
),
t AS (
    SELECT d.ad_id, d.site_code, d.decision AS filter_decision,
           CAST(CAST(d.matches AS JSON) AS VARCHAR[]) AS filters,
           try_strptime(replace(substr(d.received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') AS trigger_utc
    FROM decisions d
    WHERE d.source = 'ad-filters'
      AND CAST(d.year || '-' || d.month || '-' || d.day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}'
)
SELECT t.*, timezone(z.zone, timezone('UTC', t.trigger_utc)) AS trigger_local
FROM t LEFT JOIN zones z ON t.site_code = z.site
