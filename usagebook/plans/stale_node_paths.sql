-- Stored nodes whose path differs from the one built from the newest snapshot listing them.
WITH built AS (
    WITH rows AS (
        SELECT snapshot_ts, guid, space, 'app' AS kind, regexp_replace(concat_ws('_', 'app', coalesce(name, '')), '[^A-Za-z0-9_]', '_', 'g') AS leaf
        FROM app_snap WHERE state = 'STARTED'
        UNION ALL
        SELECT snapshot_ts, guid, space, 'svc',
               regexp_replace(concat_ws('_', 'svc', coalesce(service_plan.service_offering.name, ''),
                                        coalesce(service_plan.name, ''), coalesce(name, '')),
                              '[^A-Za-z0-9_]', '_', 'g')
        FROM service_instance_snap WHERE type = 'managed'
    ), r AS (
        SELECT rows.*, coalesce(c.customer_id, 'ffffffff-ffff-ffff-ffff-ffffffffffff') AS customer_id,
               regexp_replace('cforg_' || coalesce(c.name, ''), '[^A-Za-z0-9_]', '_', 'g') AS org_slug,
               regexp_replace('space_' || coalesce(space.name, ''), '[^A-Za-z0-9_]', '_', 'g') AS space_slug
        FROM rows LEFT JOIN cf_org c ON c.id = rows.space.organization_guid
    )
    SELECT * FROM (
        SELECT snapshot_ts, customer_id, space.organization_guid AS resource_natural_id, org_slug AS slug,
               'apps.usage.' || org_slug AS path
        FROM r WHERE NOT (space IS NULL AND kind = 'app') AND space.organization_guid IS NOT NULL
        UNION ALL
        SELECT snapshot_ts, customer_id, space.guid, space_slug, 'apps.usage.' || org_slug || '.' || space_slug
        FROM r WHERE NOT (space IS NULL AND kind = 'app') AND space.guid IS NOT NULL
        UNION ALL
        SELECT snapshot_ts, customer_id, guid, leaf, 'apps.usage.' || org_slug || '.' || space_slug || '.' || leaf
        FROM r WHERE NOT (space IS NULL AND kind = 'app')
        UNION ALL
        SELECT snapshot_ts, 'ffffffff-ffff-ffff-ffff-ffffffffffff', guid, leaf, 'orphan.' || leaf
        FROM r WHERE space IS NULL AND kind = 'app'
    )
), newest AS (
    SELECT customer_id, resource_natural_id, path FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, resource_natural_id ORDER BY snapshot_ts DESC, path DESC) AS rn
        FROM built) WHERE rn = 1
)
SELECT r.customer_id, r.resource_natural_id, r.path AS stored_path, n.path AS built_path
FROM resource_node r JOIN newest n ON n.customer_id = r.customer_id AND n.resource_natural_id = r.resource_natural_id
WHERE r.path IS DISTINCT FROM n.path
