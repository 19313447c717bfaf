-- The flagship rollup over orgs with the word 'harbor' and spaces with the word 'api'.
WITH r AS (
    SELECT id, date_trunc('month', created_at) AS period
    FROM usage_reading
    WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
), n AS (
    SELECT customer_id, resource_natural_id, string_split(path, '.') AS lb
    FROM resource_node
    WHERE path IS NOT NULL
), ns AS (
    SELECT customer_id, resource_natural_id,
           lb[3] AS l1,
           regexp_replace(lb[4], '_[^_]*$', '') AS l2,
           array_to_string(lb[4:len(lb) - 1], '.') AS l3,
           array_to_string(lb[5:], '.') AS l4
    FROM n
    WHERE len(lb) >= 5 AND lb[1] = 'apps' AND lb[2] = 'usage'
      AND list_contains(string_split(lb[3], '_'), 'cforg')
      AND list_contains(string_split(lb[4], '_'), 'space')
      AND list_contains(string_split(lb[3], '_'), 'harbor')
      AND list_contains(string_split(lb[4], '_'), 'api')
), s AS (
    SELECT ns.customer_id, r.period, ns.l1, ns.l2, ns.l3, ns.l4,
           CAST(sum(m.amount_microcredits) AS DECIMAL(38, 0)) AS total
    FROM usage_measurement m
    JOIN r ON m.reading_id = r.id
    JOIN ns ON ns.resource_natural_id = m.resource_natural_id
    GROUP BY ns.customer_id, ROLLUP (r.period, ns.l1, ns.l2, ns.l3, ns.l4)
)
SELECT customer_id, period, l1, l2, l3, l4,
       CAST(total AS BIGINT) AS total_microcredits,
       CAST(round(total * 0.000001, 3) AS DECIMAL(38, 3)) AS total_credits,
       CAST(round(total * 0.000001 * 50, 2) AS DECIMAL(38, 2)) AS total_cost
FROM s
