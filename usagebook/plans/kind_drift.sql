-- Stored service resources whose kind differs from the plan of the newest snapshot listing them.
WITH latest AS (
    SELECT guid, plan, snapshot_ts FROM (
        SELECT guid, relationships.service_plan.data.guid AS plan, snapshot_ts,
               row_number() OVER (PARTITION BY guid ORDER BY snapshot_ts DESC, relationships.service_plan.data.guid NULLS LAST) AS rn
        FROM service_instance_snap) WHERE rn = 1
)
SELECT r.natural_id, r.kind_natural_id AS stored_kind, l.plan AS latest_kind, l.snapshot_ts AS latest_snapshot_ts
FROM usage_resource r JOIN latest l ON l.guid = r.natural_id
WHERE r.meter = 'cfservices' AND l.plan IS NOT NULL AND l.plan IS DISTINCT FROM r.kind_natural_id
