-- (reading, meter, resource) groups measured more than once.
SELECT reading_id, meter, resource_natural_id, count(*) AS rows, count(DISTINCT value) AS distinct_values,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM usage_measurement x
                                         WHERE x.reading_id = m.reading_id AND x.meter = m.meter
                                           AND x.resource_natural_id = m.resource_natural_id)) AS exact_copies
FROM usage_measurement m
GROUP BY reading_id, meter, resource_natural_id
HAVING count(*) >= 2
