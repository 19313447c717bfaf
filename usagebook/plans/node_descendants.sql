-- For each three-label root, the nodes of the same customer at or below it.
SELECT r.customer_id, r.resource_natural_id AS root_resource_id, r.path AS root_path, d.resource_natural_id, d.path
FROM resource_node r JOIN resource_node d ON d.customer_id = r.customer_id
 AND (d.path = r.path OR starts_with(d.path, r.path || '.'))
WHERE len(string_split(r.path, '.')) = 3 AND d.path IS NOT NULL
