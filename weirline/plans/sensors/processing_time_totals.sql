SELECT id, (arrival_ms // 10000 + 1) * 10000 AS window_end_ms, count(*) AS cnt,
       sum(temperature) AS sum_temp, first(ts ORDER BY seq) AS first_ts
FROM sensor_readings WHERE id IS NOT NULL
GROUP BY ALL
