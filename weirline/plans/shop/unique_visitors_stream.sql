SELECT 'uv' AS label, window_end_ms, count(DISTINCT user_id) AS cnt
FROM $shop_views WHERE user_id IS NOT NULL AND (high IS NULL OR window_end_ms > high * 1000)
GROUP BY ALL
