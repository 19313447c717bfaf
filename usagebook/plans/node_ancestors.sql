-- For each node, the nodes of the same customer at or above it on whole labels.
SELECT n.customer_id, n.resource_natural_id, a.resource_natural_id AS ancestor_resource_id, a.path AS ancestor_path,
       CAST(len(string_split(a.path, '.')) AS INTEGER) AS depth
FROM resource_node n JOIN resource_node a ON a.customer_id = n.customer_id
 AND (a.path = n.path OR starts_with(n.path, a.path || '.'))
WHERE n.path IS NOT NULL AND a.path IS NOT NULL
