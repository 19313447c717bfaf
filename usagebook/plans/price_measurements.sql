-- March 2025 (New York) measurements with unpriced rows priced by the price valid at reading time.
WITH r AS (
    SELECT id, created_at FROM usage_reading
    WHERE created_at >= TIMESTAMPTZ '2025-03-01 05:00:00+00' AND created_at < TIMESTAMPTZ '2025-04-01 04:00:00+00'
), k AS (
    SELECT meter, natural_id, min(kind_natural_id) AS kind FROM usage_resource GROUP BY meter, natural_id
), f AS (
    SELECT m.*, r.created_at, k.kind, row_number() OVER () AS rid
    FROM usage_measurement m JOIN r ON m.reading_id = r.id
    LEFT JOIN k ON k.meter = m.meter AND k.natural_id = m.resource_natural_id
), cand AS (
    SELECT f.rid, p.id AS pid, p.microcredits_per_unit AS rate, p.unit,
           row_number() OVER (PARTITION BY f.rid ORDER BY p.valid_from DESC NULLS LAST, p.id DESC) AS rn
    FROM f JOIN price_list p ON p.meter = f.meter AND p.kind_natural_id = f.kind
     AND (p.valid_from IS NULL OR p.valid_from <= f.created_at) AND (p.valid_to IS NULL OR f.created_at < p.valid_to)
), w AS (SELECT * FROM cand WHERE rn = 1)
SELECT f.reading_id, f.meter, f.resource_natural_id, f.value,
       CASE WHEN f.amount_microcredits IS NOT NULL THEN f.amount_microcredits
            WHEN w.pid IS NOT NULL THEN CAST(CASE WHEN CAST(w.rate AS HUGEINT) * f.value >= 0 THEN (CAST(w.rate AS HUGEINT) * f.value) // w.unit
                                 ELSE -((-(CAST(w.rate AS HUGEINT) * f.value)) // w.unit) END AS BIGINT) END AS amount_microcredits,
       CASE WHEN f.amount_microcredits IS NOT NULL THEN f.price_id ELSE w.pid END AS price_id,
       f.amount_microcredits IS NULL AND w.pid IS NOT NULL AS newly_priced
FROM f LEFT JOIN w ON w.rid = f.rid
