WITH watched AS (
    SELECT * FROM $timed_readings
    WHERE temperature IS NOT NULL AND (high IS NULL OR ts + 1000 > high)
)
SELECT rise_seq, id, rise_ms + 10000 AS alert_ms FROM $temperature_runs
WHERE rise_seq IS NOT NULL AND (fall_ms IS NULL OR fall_ms > alert_ms)
