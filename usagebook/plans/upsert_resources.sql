-- Stored resources with the newest snapshot's managed instances applied as kind and org changes.
WITH ch AS (
    SELECT 'cfservices' AS meter, guid AS natural_id, relationships.service_plan.data.guid AS kind_natural_id,
           CASE WHEN space.organization_guid = '' THEN NULL ELSE space.organization_guid END AS cf_org_id
    FROM service_instance_snap
    WHERE type = 'managed' AND snapshot_ts = (SELECT max(snapshot_ts) FROM service_instance_snap)
), one AS (
    SELECT meter, natural_id, kind_natural_id, cf_org_id FROM (
        SELECT *, row_number() OVER (PARTITION BY meter, natural_id ORDER BY kind_natural_id NULLS LAST, cf_org_id NULLS LAST) AS rn
        FROM ch) WHERE rn = 1
)
SELECT meter, natural_id, kind_natural_id, cf_org_id FROM usage_resource r
WHERE NOT EXISTS (SELECT 1 FROM one WHERE one.meter = r.meter AND one.natural_id = r.natural_id)
UNION ALL
SELECT * FROM one
