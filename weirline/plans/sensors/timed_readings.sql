-- Readings with a sensor and a time. `high` is the largest time that arrived before a reading, and
-- `overdue_ms` how far that was past the end of its five-second window.
SELECT *, (floor(ts / 5000)::BIGINT + 1) * 5000 AS window_end_ms,
       coalesce(high - window_end_ms, -1) AS overdue_ms
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM sensor_readings
)
WHERE id IS NOT NULL AND ts IS NOT NULL
