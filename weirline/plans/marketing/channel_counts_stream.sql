SELECT channel, behavior, window_end_ms, count(*) AS cnt
FROM $promotions_in_windows WHERE high IS NULL OR window_end_ms + 1000 > high
GROUP BY ALL
