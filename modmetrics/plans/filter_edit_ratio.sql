-- Share of reviews after each filter version's trigger that were edits or rejects, on local day {d}.
SELECT site_code, filter_id, filter_version, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE moderator_decision = 'edit') AS BIGINT) AS edits,
       CAST(count(*) FILTER (WHERE moderator_decision = 'reject') AS BIGINT) AS rejects,
       count(*) FILTER (WHERE moderator_decision = 'edit') / count(*) AS edit_ratio,
       count(*) FILTER (WHERE moderator_decision = 'reject') / count(*) AS reject_ratio
FROM {sql:hit_facts} WHERE moderator_decision IN ('accept', 'edit', 'reject') GROUP BY 1, 2, 3
