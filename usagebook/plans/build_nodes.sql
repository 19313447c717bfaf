-- Org, space and leaf report nodes from every started app and managed instance of every snapshot.
WITH rows AS (
    SELECT guid, space, 'app' AS kind, regexp_replace(concat_ws('_', 'app', coalesce(name, '')), '[^A-Za-z0-9_]', '_', 'g') AS leaf
    FROM app_snap WHERE state = 'STARTED'
    UNION ALL
    SELECT guid, space, 'svc',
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
SELECT DISTINCT * FROM (
    SELECT customer_id, space.organization_guid AS resource_natural_id, org_slug AS slug,
           'apps.usage.' || org_slug AS path
    FROM r WHERE NOT (space IS NULL AND kind = 'app') AND space.organization_guid IS NOT NULL
    UNION ALL
    SELECT customer_id, space.guid, space_slug, 'apps.usage.' || org_slug || '.' || space_slug
    FROM r WHERE NOT (space IS NULL AND kind = 'app') AND space.guid IS NOT NULL
    UNION ALL
    SELECT customer_id, guid, leaf, 'apps.usage.' || org_slug || '.' || space_slug || '.' || leaf
    FROM r WHERE NOT (space IS NULL AND kind = 'app')
    UNION ALL
    SELECT 'ffffffff-ffff-ffff-ffff-ffffffffffff', guid, leaf, 'orphan.' || leaf
    FROM r WHERE space IS NULL AND kind = 'app'
)
