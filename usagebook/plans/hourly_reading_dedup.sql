-- Which snapshot claims each UTC hour: the first received in an hour with no stored reading.
WITH s AS (
    SELECT snapshot_ts, min(received_at) AS received_at, date_trunc('hour', snapshot_ts) AS hour
    FROM (
        SELECT snapshot_ts, received_at FROM app_snap
        UNION ALL SELECT snapshot_ts, received_at FROM process_snap
        UNION ALL SELECT snapshot_ts, received_at FROM service_instance_snap
    ) GROUP BY snapshot_ts
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY received_at NULLS LAST, snapshot_ts) AS rn FROM s
)
SELECT snapshot_ts, received_at, hour,
       rn = 1 AND hour NOT IN (SELECT DISTINCT date_trunc('hour', created_at) FROM usage_reading WHERE created_at IS NOT NULL) AS accepted
FROM ranked
