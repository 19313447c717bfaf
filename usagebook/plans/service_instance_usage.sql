-- Value 1 per managed service instance and snapshot, with plan and offering names.
SELECT snapshot_ts, 'cfservices' AS meter, guid AS resource_natural_id,
       relationships.service_plan.data.guid AS kind_natural_id, CAST(1 AS BIGINT) AS value,
       service_plan.name AS plan_name, service_plan.service_offering.name AS offering_name,
       list_filter([CASE WHEN service_plan IS NULL THEN 'plan not found' END,
                    CASE WHEN service_plan.service_offering IS NULL THEN 'offering not found' END],
                   lambda x: x IS NOT NULL) AS errors
FROM service_instance_snap
WHERE type = 'managed'
