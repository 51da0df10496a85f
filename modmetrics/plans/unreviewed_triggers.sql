-- Premoderate triggers on local day {d} that no moderator reviewed within 24 hours.
WITH t AS (
    SELECT ad_id, site_code, trigger_utc, min(trigger_local) AS trigger_local, min(filters) AS filters
    FROM {sql:filter_triggers}
    WHERE filter_decision = 'premoderate' AND trigger_local IS NOT NULL AND CAST(trigger_local AS DATE) = DATE '{d}'
    GROUP BY 1, 2, 3
),
r AS (
    SELECT CAST(ad_id AS VARCHAR) AS ad_id, site_code, received_ts FROM dequeued
    WHERE decision IN ('accept', 'edit', 'reject')
      AND CAST(year || '-' || month || '-' || day AS DATE) BETWEEN DATE '{d}' - 1 AND DATE '{d}' + 2
)
SELECT * FROM t
WHERE NOT EXISTS (
    SELECT 1 FROM r WHERE r.ad_id = t.ad_id AND r.site_code = t.site_code
      AND r.received_ts > t.trigger_utc AND r.received_ts <= t.trigger_utc + INTERVAL 24 HOUR
)
