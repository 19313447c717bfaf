-- All-time usage per customer, org and space, environment suffixes merged.
WITH n AS (
    SELECT customer_id, resource_natural_id, string_split(path, '.') AS lb
    FROM resource_node WHERE path IS NOT NULL
), ns AS (
    SELECT customer_id, resource_natural_id,
           array_to_string(lb[2:len(lb) - 2], '.') AS org,
           regexp_replace(array_to_string(lb[2:len(lb) - 1], '.'), '_?(test|dev|stage|staging|prod)$', '') AS space
    FROM n
    WHERE len(lb) >= 5 AND lb[1] = 'apps' AND lb[2] = 'usage'
      AND starts_with(lb[3], 'cforg') AND starts_with(lb[4], 'space')
)
SELECT ns.customer_id, ns.org, ns.space,
       CAST(sum(m.amount_microcredits) AS BIGINT) AS total_microcredits,
       CAST(CAST(sum(m.amount_microcredits) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS total_credits
FROM usage_measurement m JOIN ns ON ns.resource_natural_id = m.resource_natural_id
GROUP BY ns.customer_id, ns.org, ns.space
