SELECT id, (arrival_ms // 10000 + 1) * 10000 AS window_end_ms, count(*) AS cnt,
       median(temperature) AS median_temp
FROM sensor_readings WHERE id IS NOT NULL
GROUP BY ALL
