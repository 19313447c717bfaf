-- Disjoint validity ranges per (meter, kind) with the price that applies in each.
WITH p AS (
    SELECT meter, kind_natural_id, id, microcredits_per_unit, unit,
           coalesce(valid_from, TIMESTAMPTZ '0001-01-01 00:00:00+00') AS vf,
           coalesce(valid_to, TIMESTAMPTZ '9999-12-31 00:00:00+00') AS vt
    FROM price_list
), b AS (
    SELECT DISTINCT meter, kind_natural_id, t FROM (
        SELECT meter, kind_natural_id, vf AS t FROM p UNION ALL SELECT meter, kind_natural_id, vt FROM p)
), pieces AS (
    SELECT * FROM (
        SELECT meter, kind_natural_id, t, lead(t) OVER (PARTITION BY meter, kind_natural_id ORDER BY t) AS t_end FROM b)
    WHERE t_end IS NOT NULL
), win AS (
    SELECT * FROM (
        SELECT x.meter, x.kind_natural_id, x.t, x.t_end, p.id, p.microcredits_per_unit, p.unit,
               row_number() OVER (PARTITION BY x.meter, x.kind_natural_id, x.t ORDER BY p.vf DESC, p.id DESC) AS rn
        FROM pieces x JOIN p ON p.meter = x.meter AND p.kind_natural_id = x.kind_natural_id
         AND p.vf <= x.t AND p.vt >= x.t_end)
    WHERE rn = 1
), runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY meter, kind_natural_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS run FROM (
        SELECT *, CASE WHEN lag(t_end) OVER w = t AND lag(id) OVER w = id THEN 0 ELSE 1 END AS new_run
        FROM win WINDOW w AS (PARTITION BY meter, kind_natural_id ORDER BY t))
), merged AS (
    SELECT meter, kind_natural_id, id, microcredits_per_unit, unit, min(t) AS t, max(t_end) AS t_end
    FROM runs GROUP BY meter, kind_natural_id, run, id, microcredits_per_unit, unit
)
SELECT meter, kind_natural_id,
       CASE WHEN t = TIMESTAMPTZ '0001-01-01 00:00:00+00' THEN NULL ELSE t END AS range_from,
       CASE WHEN t_end = TIMESTAMPTZ '9999-12-31 00:00:00+00' THEN NULL ELSE t_end END AS range_to,
       id AS price_id, microcredits_per_unit, unit
FROM merged
