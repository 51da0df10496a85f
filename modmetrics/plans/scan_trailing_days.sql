-- Reviews loaded on {d} and the two days before.
SELECT * FROM dequeued
WHERE CAST(year || '-' || month || '-' || day AS DATE) BETWEEN DATE '{d}' - 2 AND DATE '{d}'
