-- Verdicts loaded on {d}.
SELECT * FROM verdicts WHERE CAST(year || '-' || month || '-' || day AS DATE) = DATE '{d}'
