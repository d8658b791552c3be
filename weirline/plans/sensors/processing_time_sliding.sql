SELECT id, (arrival_ms // 300000 + step) * 300000 AS window_end_ms, count(*) AS cnt
FROM (SELECT *, unnest(range(1, 13)) AS step FROM sensor_readings WHERE id IS NOT NULL)
GROUP BY ALL
