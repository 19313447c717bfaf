-- Resource ids held by two or more customers.
SELECT resource_natural_id, count(DISTINCT customer_id) AS customers, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM resource_node WHERE customer_id IS NOT NULL
GROUP BY resource_natural_id HAVING count(DISTINCT customer_id) >= 2
