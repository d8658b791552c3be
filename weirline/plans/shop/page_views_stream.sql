SELECT 'pv' AS label, window_end_ms, count(*) AS cnt
FROM $shop_views WHERE high IS NULL OR window_end_ms > high * 1000
GROUP BY ALL
