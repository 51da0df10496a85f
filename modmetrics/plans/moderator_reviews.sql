-- Accept, edit and reject reviews loaded on {d} and the day before.
WITH zones(site, zone) AS (
    VALUES ('bg', 'Europe/Sofia'), ('kz', 'Asia/Almaty'), ('pl', 'Europe/Warsaw'),
           ('pt', 'Europe/Lisbon'), ('ro', 'Europe/Bucharest'), ('ua', 'Europe/Kiev'),
           ('uz', 'Asia/Tashkent')
)
SELECT CAST(q.ad_id AS VARCHAR) AS ad_id, q.site_code, q.decision AS moderator_decision,
       q.received_ts AS review_utc, timezone(z.zone, timezone('UTC', q.received_ts)) AS review_local
FROM dequeued q LEFT JOIN zones z ON q.site_code = z.site
WHERE q.decision IN ('accept', 'edit', 'reject')
  AND CAST(q.year || '-' || q.month || '-' || q.day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}'
