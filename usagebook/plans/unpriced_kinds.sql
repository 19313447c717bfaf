-- Kinds in use with no price valid on 2025-03-15.
SELECT r.meter, r.kind_natural_id, count(*) AS resources,
       NOT EXISTS (SELECT 1 FROM price_list p WHERE p.meter = r.meter AND p.kind_natural_id = r.kind_natural_id) AS never_priced
FROM usage_resource r
WHERE NOT EXISTS (
    SELECT 1 FROM price_list p
    WHERE p.meter = r.meter AND p.kind_natural_id = r.kind_natural_id
      AND (p.valid_from IS NULL OR p.valid_from <= TIMESTAMPTZ '2025-03-15 00:00:00+00')
      AND (p.valid_to IS NULL OR TIMESTAMPTZ '2025-03-15 00:00:00+00' < p.valid_to))
GROUP BY r.meter, r.kind_natural_id
