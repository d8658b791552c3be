WITH marked AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) > 60000, true) AS opens
    FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY ts, seq) AS burst FROM marked)
SELECT id, min(ts) AS session_start_ms, max(ts) + 60000 AS session_end_ms, count(*) AS cnt
FROM numbered GROUP BY id, burst
