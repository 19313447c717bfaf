-- Every item of a snapshot beside itself in the snapshot before; one row per attribute that differs.
WITH mem AS (
    SELECT snapshot_ts, relationships.app.data.guid AS guid, sum(instances * memory_in_mb) AS memory FROM process_snap GROUP BY ALL
), item AS (
    SELECT 'app' AS listing, a.snapshot_ts, a.guid, min(name) AS name, min(state) AS state, min(relationships.space.data.guid) AS space,
           CAST(NULL AS VARCHAR) AS plan, CAST(CAST(coalesce(min(mem.memory), 0) AS BIGINT) AS VARCHAR) AS memory
    FROM app_snap a LEFT JOIN mem ON mem.snapshot_ts = a.snapshot_ts AND mem.guid = a.guid GROUP BY a.snapshot_ts, a.guid
    UNION ALL
    SELECT 'service_instance', snapshot_ts, guid, min(name), min(type), min(relationships.space.data.guid),
           min(relationships.service_plan.data.guid), NULL FROM service_instance_snap GROUP BY snapshot_ts, guid
), times AS (
    SELECT listing, snapshot_ts, lag(snapshot_ts) OVER (PARTITION BY listing ORDER BY snapshot_ts) AS previous
    FROM (SELECT DISTINCT listing, snapshot_ts FROM item)
), was AS (SELECT t.snapshot_ts AS at, i.* FROM times t JOIN item i ON i.listing = t.listing AND i.snapshot_ts = t.previous),
now AS (SELECT t.snapshot_ts AS at, i.* FROM times t JOIN item i ON i.listing = t.listing AND i.snapshot_ts = t.snapshot_ts WHERE t.previous IS NOT NULL),
pair AS (
    SELECT coalesce(o.listing, n.listing) AS listing, coalesce(o.guid, n.guid) AS guid, coalesce(o.at, n.at) AS snapshot_ts,
           o.guid IS NOT NULL AS was_listed, n.guid IS NOT NULL AS is_listed, unnest([
               {'a': 'listed', 'o': CAST(o.guid IS NOT NULL AS VARCHAR), 'n': CAST(n.guid IS NOT NULL AS VARCHAR)},
               {'a': 'name', 'o': o.name, 'n': n.name}, {'a': 'state', 'o': o.state, 'n': n.state}, {'a': 'space', 'o': o.space, 'n': n.space},
               {'a': 'plan', 'o': o.plan, 'n': n.plan}, {'a': 'memory', 'o': o.memory, 'n': n.memory}]) AS v
    FROM was o FULL JOIN now n ON n.listing = o.listing AND n.guid = o.guid AND n.at = o.at
)
SELECT listing, guid, snapshot_ts, v.a AS attribute, v.o AS old_value, v.n AS new_value FROM pair
WHERE v.o IS DISTINCT FROM v.n AND (v.a = 'listed' OR (was_listed AND is_listed))
