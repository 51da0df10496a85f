-- Filter triggers per known site, local date and local hour over the whole log.
WITH zones(site, zone) AS (
    VALUES ('bg', 'Europe/Sofia'), ('kz', 'Asia/Almaty'), ('pl', 'Europe/Warsaw'),
           ('pt', 'Europe/Lisbon'), ('ro', 'Europe/Bucharest'), ('ua', 'Europe/Kiev'),
           ('uz', 'Asia/Tashkent')
),
t AS (
    SELECT d.site_code, d.decision,
           timezone(z.zone, timezone('UTC', try_strptime(replace(substr(d.received, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'))) AS loc
    FROM decisions d JOIN zones z ON d.site_code = z.site
    WHERE d.source = 'ad-filters'
)
SELECT site_code, CAST(loc AS DATE) AS local_date, CAST(hour(loc) AS INTEGER) AS local_hour,
       CAST(count(*) AS BIGINT) AS triggers, CAST(count(*) FILTER (WHERE decision = 'reject') AS BIGINT) AS auto_rejects
FROM t WHERE loc IS NOT NULL GROUP BY 1, 2, 3
