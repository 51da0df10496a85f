-- Snapshot after daily snapshot runs ending on {end}: exactly the samples of {end}.
SELECT * FROM {sql:fp_samples}
