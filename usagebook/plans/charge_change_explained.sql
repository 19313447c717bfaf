-- February against March 2025 (New York) per org, with March's use also at the prices of the last minute of February.
WITH f AS (
    SELECT row_number() OVER () AS rid, m.meter, m.resource_natural_id AS res, m.value, m.amount_microcredits AS amount, r.created_at,
           r.created_at >= TIMESTAMPTZ '2025-03-01 05:00:00+00' AS later
    FROM usage_measurement m JOIN usage_reading r ON r.id = m.reading_id
    WHERE r.created_at >= TIMESTAMPTZ '2025-02-01 05:00:00+00' AND r.created_at < TIMESTAMPTZ '2025-04-01 04:00:00+00'
), k AS (SELECT meter, natural_id AS res, min(kind_natural_id) AS kind, min(cf_org_id) AS org_id FROM usage_resource GROUP BY ALL),
asked AS (
    SELECT rid, meter, res, value, created_at AS at, 'own' AS which FROM f
    UNION ALL SELECT rid, meter, res, value, TIMESTAMPTZ '2025-03-01 04:59:00+00', 'old' FROM f WHERE later
), cost AS (
    SELECT rid, which, arg_max(CAST(trunc(CAST(p.microcredits_per_unit AS HUGEINT) * a.value / CAST(p.unit AS DOUBLE)) AS BIGINT),
                               (coalesce(p.valid_from, TIMESTAMPTZ '0001-01-01 00:00:00+00'), p.id)) AS amount
    FROM asked a JOIN k USING (meter, res) JOIN price_list p ON p.meter = a.meter AND p.kind_natural_id = k.kind
     AND (p.valid_from IS NULL OR p.valid_from <= a.at) AND (p.valid_to IS NULL OR a.at < p.valid_to) GROUP BY rid, which
), priced AS (
    SELECT f.meter, f.res, f.later, coalesce(f.amount, own.amount) AS amount, coalesce(old.amount, f.amount, own.amount) AS old
    FROM f LEFT JOIN cost own ON own.rid = f.rid AND own.which = 'own' LEFT JOIN cost old ON old.rid = f.rid AND old.which = 'old'
    WHERE coalesce(f.amount, own.amount) IS NOT NULL
), r AS (
    SELECT meter, res, sum(amount) FILTER (NOT later) AS previous, sum(amount) FILTER (later) AS current, sum(old) FILTER (later) AS old
    FROM priced GROUP BY meter, res
)
SELECT o.customer_id, k.org_id, CAST(coalesce(sum(previous), 0) AS BIGINT) AS previous, CAST(coalesce(sum(current), 0) AS BIGINT) AS current,
       CAST(coalesce(sum(current - old), 0) AS BIGINT) AS price_effect,
       CAST(coalesce(sum(old) FILTER (previous IS NULL), 0) AS BIGINT) AS started,
       CAST(coalesce(-sum(previous) FILTER (old IS NULL), 0) AS BIGINT) AS ended, CAST(coalesce(sum(old - previous), 0) AS BIGINT) AS use_effect
FROM r LEFT JOIN k USING (meter, res) LEFT JOIN cf_org o ON o.id = k.org_id GROUP BY 1, 2
