SELECT id, count(id) AS cnt, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY id
