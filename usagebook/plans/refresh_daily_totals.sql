-- Totals per org, meter and UTC day over all measurements, March 2025 (New York) priced.
WITH res AS (SELECT meter, natural_id, min(cf_org_id) AS org_id FROM usage_resource GROUP BY ALL),
march AS (SELECT id FROM usage_reading
          WHERE created_at >= TIMESTAMPTZ '2025-03-01 05:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-01 04:00:00+00'),
facts AS (
    SELECT reading_id, meter, resource_natural_id, value, amount_microcredits, newly_priced FROM ({price_measurements}) p
    UNION ALL
    SELECT reading_id, meter, resource_natural_id, value, amount_microcredits, false FROM usage_measurement
    WHERE reading_id NOT IN (SELECT id FROM march)
)
SELECT res.org_id, f.meter, CAST(r.created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS measurements,
       CAST(sum(f.value) AS BIGINT) AS quantity, CAST(sum(f.amount_microcredits) AS BIGINT) AS microcredits,
       bool_or(f.newly_priced) AS refreshed
FROM facts f JOIN usage_reading r ON r.id = f.reading_id
LEFT JOIN res ON res.meter = f.meter AND res.natural_id = f.resource_natural_id
GROUP BY 1, 2, 3
