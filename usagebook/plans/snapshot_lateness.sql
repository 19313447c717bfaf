-- Per snapshot: earliest arrival, delay, lateness, rows per listing and whether it is its hour's second.
WITH r AS (
    SELECT snapshot_ts, received_at, 'app' AS listing FROM app_snap
    UNION ALL SELECT snapshot_ts, received_at, 'process' FROM process_snap
    UNION ALL SELECT snapshot_ts, received_at, 'service_instance' FROM service_instance_snap
), s AS (
    SELECT snapshot_ts, min(received_at) AS received_at,
           count(*) FILTER (WHERE listing = 'app') AS apps,
           count(*) FILTER (WHERE listing = 'process') AS processes,
           count(*) FILTER (WHERE listing = 'service_instance') AS instances
    FROM r GROUP BY snapshot_ts
)
SELECT snapshot_ts, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(snapshot_ts)) / 1000000) AS BIGINT) AS delay_seconds,
       floor((epoch_us(received_at) - epoch_us(snapshot_ts)) / 1000000) > 3600 AS late,
       apps, processes, instances,
       row_number() OVER (PARTITION BY date_trunc('hour', snapshot_ts) ORDER BY snapshot_ts) > 1 AS second_in_hour
FROM s
