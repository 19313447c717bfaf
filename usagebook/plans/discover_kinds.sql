-- (meter, kind) pairs of accepted observations not yet stored.
WITH acc AS (
    WITH u AS (
        WITH p AS (
            SELECT snapshot_ts, relationships.app.data.guid AS app_guid, sum(instances * memory_in_mb) AS mb
            FROM process_snap GROUP BY ALL
        ), obs AS (
            SELECT a.snapshot_ts, 'cfapps' AS meter, a.guid AS resource_natural_id, '' AS kind_natural_id,
                   a.space, CAST(coalesce(p.mb, 0) AS BIGINT) AS value, CAST([] AS VARCHAR[]) AS meter_errors
            FROM app_snap a LEFT JOIN p ON p.snapshot_ts = a.snapshot_ts AND p.app_guid = a.guid
            WHERE a.state = 'STARTED'
            UNION ALL
            SELECT snapshot_ts, 'cfservices', guid, relationships.service_plan.data.guid, space, 1,
                   list_filter([CASE WHEN service_plan IS NULL THEN 'plan not found' END,
                                CASE WHEN service_plan.service_offering IS NULL THEN 'offering not found' END],
                               lambda x: x IS NOT NULL)
            FROM service_instance_snap WHERE type = 'managed'
        ), o AS (
            SELECT *, CASE WHEN space IS NULL OR space.organization_guid = '' THEN NULL
                           ELSE space.organization_guid END AS org_id
            FROM obs
        )
        SELECT o.snapshot_ts, o.meter, o.resource_natural_id, o.kind_natural_id, o.org_id, c.customer_id, o.value,
               list_concat(CASE WHEN o.space IS NULL THEN ['space not found'] ELSE CAST([] AS VARCHAR[]) END,
                           o.meter_errors) AS errors
        FROM o LEFT JOIN cf_org c ON c.id = o.org_id
    ), s AS (
        SELECT snapshot_ts, meter, resource_natural_id, kind_natural_id, org_id, value,
               CASE WHEN meter = '' AND resource_natural_id = '' THEN 'empty'
                    WHEN org_id IS NOT NULL AND org_id <> ''
                         AND NOT regexp_full_match(org_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}')
                    THEN 'bad_org' END AS reason
        FROM u
    )
    SELECT snapshot_ts, meter, resource_natural_id, kind_natural_id,
           CASE WHEN reason = 'bad_org' THEN org_id WHEN org_id IS NULL OR org_id = '' THEN NULL ELSE lower(org_id) END AS org_id,
           value, reason IS NULL AS accepted, reason
    FROM s
)
SELECT DISTINCT meter, kind_natural_id AS natural_id, CAST(NULL AS VARCHAR) AS name FROM acc a
WHERE accepted AND NOT EXISTS (
    SELECT 1 FROM usage_resource r
    WHERE r.meter IS NOT DISTINCT FROM a.meter AND r.kind_natural_id IS NOT DISTINCT FROM a.kind_natural_id)
