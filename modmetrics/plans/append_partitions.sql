-- Snapshot table after appending the samples of the day before {d}, then of {d}.
SELECT * FROM {sql:fp_samples@-1}
UNION ALL
SELECT * FROM {sql:fp_samples}
