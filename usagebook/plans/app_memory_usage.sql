-- Memory MB per started app and snapshot, summed over its processes.
WITH p AS (
    SELECT snapshot_ts, relationships.app.data.guid AS app_guid, sum(instances * memory_in_mb) AS mb
    FROM process_snap GROUP BY ALL
)
SELECT a.snapshot_ts, 'cfapps' AS meter, a.guid AS resource_natural_id, '' AS kind_natural_id,
       CAST(coalesce(p.mb, 0) AS BIGINT) AS value
FROM app_snap a LEFT JOIN p ON p.snapshot_ts = a.snapshot_ts AND p.app_guid = a.guid
WHERE a.state = 'STARTED'
