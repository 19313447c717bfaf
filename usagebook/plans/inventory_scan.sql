-- The three snapshot listings as one flat row per listed item.
SELECT 'app' AS listing, snapshot_ts, received_at, guid, name, state,
       relationships.space.data.guid AS parent_guid, space.organization_guid AS org_guid,
       CAST(NULL AS VARCHAR) AS plan_guid, CAST(NULL AS BIGINT) AS instances, CAST(NULL AS BIGINT) AS memory_in_mb
FROM app_snap
UNION ALL
SELECT 'process', snapshot_ts, received_at, guid, NULL, type, relationships.app.data.guid, NULL, NULL,
       instances, memory_in_mb
FROM process_snap
UNION ALL
SELECT 'service_instance', snapshot_ts, received_at, guid, name, type, relationships.space.data.guid,
       space.organization_guid, relationships.service_plan.data.guid, NULL, NULL
FROM service_instance_snap
