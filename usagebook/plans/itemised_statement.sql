-- April 2025 (New York) usage and cost per customer, org, meter and kind, over stored and newly recorded readings.
WITH recorded AS (
{hourly_usage_recording}
), seen AS (
    SELECT meter, resource_natural_id AS natural_id, kind_natural_id AS kind, org_id,
           row_number() OVER (PARTITION BY meter, resource_natural_id
                              ORDER BY reading_created_at, kind_natural_id NULLS LAST, org_id NULLS LAST) AS rn
    FROM recorded
), stored AS (
    SELECT meter, natural_id, min(kind_natural_id) AS kind, min(cf_org_id) AS org_id FROM usage_resource GROUP BY meter, natural_id
), res AS (
    SELECT * FROM stored
    UNION ALL
    SELECT meter, natural_id, kind, org_id FROM seen ANTI JOIN stored USING (meter, natural_id) WHERE rn = 1
), facts AS (
    SELECT r.created_at, m.meter, m.resource_natural_id, m.value, m.amount_microcredits AS amount
    FROM usage_measurement m JOIN usage_reading r ON r.id = m.reading_id
    UNION ALL
    SELECT reading_created_at, meter, resource_natural_id, value, NULL FROM recorded
), f AS (
    SELECT facts.*, res.kind, res.org_id, row_number() OVER () AS rid
    FROM facts LEFT JOIN res ON res.meter = facts.meter AND res.natural_id = facts.resource_natural_id
    WHERE created_at >= TIMESTAMPTZ '2025-04-01 04:00:00+00' AND created_at < TIMESTAMPTZ '2025-05-01 04:00:00+00'
), cand AS (
    SELECT f.rid, CAST(p.microcredits_per_unit AS HUGEINT) * f.value AS gross, p.unit,
           row_number() OVER (PARTITION BY f.rid ORDER BY p.valid_from DESC NULLS LAST, p.id DESC) AS rn
    FROM f JOIN price_list p ON p.meter = f.meter AND p.kind_natural_id = f.kind
     AND (p.valid_from IS NULL OR p.valid_from <= f.created_at) AND (p.valid_to IS NULL OR f.created_at < p.valid_to)
), priced AS (
    SELECT f.*, coalesce(f.amount, CASE WHEN gross >= 0 THEN gross // unit ELSE -((-gross) // unit) END) AS charged
    FROM f LEFT JOIN cand ON cand.rid = f.rid AND cand.rn = 1
)
SELECT c.customer_id, p.org_id, p.meter, p.kind AS kind_natural_id, count(*) AS measurements,
       CAST(sum(p.value) AS BIGINT) AS quantity, count(*) - count(p.charged) AS unpriced,
       CAST(sum(p.charged) AS BIGINT) AS microcredits,
       round(CAST(sum(p.charged) AS DECIMAL(30, 0)) * 0.00005, 2) AS cost
FROM priced p LEFT JOIN cf_org c ON c.id = p.org_id
GROUP BY c.customer_id, p.org_id, p.meter, p.kind
