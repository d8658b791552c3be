SELECT id, (floor(ts / 300000)::BIGINT + step) * 300000 AS window_end_ms, count(*) AS cnt,
       avg(temperature) AS avg_temp
FROM (SELECT *, unnest(range(1, 13)) AS step FROM $temperatures WHERE ts IS NOT NULL)
GROUP BY ALL
