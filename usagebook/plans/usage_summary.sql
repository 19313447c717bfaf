-- Each org of last month's rollup scope with its spaces and their totals.
WITH r AS (
    SELECT id FROM usage_reading
    WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'
), n AS (
    SELECT customer_id, resource_natural_id, string_split(path, '.') AS lb
    FROM resource_node WHERE path IS NOT NULL
), ns AS (
    SELECT customer_id, resource_natural_id, lb[3] AS l1, array_to_string(lb[4:len(lb) - 1], '.') AS l3
    FROM n
    WHERE len(lb) >= 5 AND lb[1] = 'apps' AND lb[2] = 'usage'
      AND list_contains(string_split(lb[3], '_'), 'cforg')
      AND list_contains(string_split(lb[4], '_'), 'space')
), sp AS (
    SELECT ns.customer_id, ns.l1, ns.l3, CAST(sum(m.amount_microcredits) AS BIGINT) AS mc
    FROM usage_measurement m JOIN r ON m.reading_id = r.id
    JOIN ns ON ns.resource_natural_id = m.resource_natural_id
    GROUP BY ns.customer_id, ns.l1, ns.l3
)
SELECT customer_id, l1 AS org, CAST(sum(mc) AS BIGINT) AS total_microcredits,
       list({'space': l3, 'microcredits': mc} ORDER BY l3) AS spaces
FROM sp GROUP BY customer_id, l1
