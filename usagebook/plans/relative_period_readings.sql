-- Readings of the month before 2025-03-15, cut in UTC.
SELECT id, created_at, periodic, date_trunc('month', created_at) AS period
FROM usage_reading
WHERE created_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
