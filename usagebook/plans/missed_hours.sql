-- UTC hours without a reading between the first and last reading, with the readings around each gap.
WITH h AS (
    SELECT unnest(generate_series(date_trunc('hour', min(created_at)), date_trunc('hour', max(created_at)), INTERVAL 1 HOUR)) AS hour
    FROM usage_reading
), gaps AS (
    SELECT hour FROM h WHERE NOT EXISTS (
        SELECT 1 FROM usage_reading r WHERE r.created_at >= h.hour AND r.created_at < h.hour + INTERVAL 1 HOUR)
)
SELECT hour,
       (SELECT id FROM usage_reading r WHERE r.created_at < g.hour ORDER BY created_at DESC, id DESC LIMIT 1) AS previous_reading_id,
       (SELECT id FROM usage_reading r WHERE r.created_at >= g.hour ORDER BY created_at, id LIMIT 1) AS next_reading_id
FROM gaps g
