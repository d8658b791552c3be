SELECT id, window_end_ms, seq, ts, temperature
FROM $timed_readings WHERE temperature IS NOT NULL AND overdue_ms < 1500
QUALIFY row_number() OVER (PARTITION BY id, window_end_ms ORDER BY temperature DESC, seq) = 1
