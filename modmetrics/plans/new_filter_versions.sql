-- Filter versions first seen on UTC day {d} (late loads included), with the version they replace.
WITH c AS (SELECT * FROM {sql:filter_catalog_upsert@+4} WHERE first_seen_utc IS NOT NULL)
SELECT c.filter_id, c.filter_version, c.first_seen_utc,
       (SELECT p.filter_version FROM c p WHERE p.filter_id = c.filter_id AND p.first_seen_utc < c.first_seen_utc
        ORDER BY p.first_seen_utc DESC, p.filter_version DESC LIMIT 1) AS previous_version,
       (SELECT max(p.first_seen_utc) FROM c p WHERE p.filter_id = c.filter_id AND p.first_seen_utc < c.first_seen_utc) AS previous_first_seen_utc
FROM c WHERE CAST(c.first_seen_utc AS DATE) = DATE '{d}'
