SELECT seq, id, ts, temperature, window_end_ms
FROM $timed_readings WHERE temperature IS NOT NULL AND overdue_ms >= 1500
