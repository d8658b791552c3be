SELECT channel, behavior, window_end_ms, count(*) AS cnt FROM $promotions_in_windows GROUP BY ALL
