SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS cnt
FROM sensor_readings WHERE id IS NOT NULL
