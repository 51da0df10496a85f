-- Every distinct verdict row once.
SELECT DISTINCT * FROM verdicts
