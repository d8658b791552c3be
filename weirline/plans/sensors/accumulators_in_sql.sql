SELECT id, avg(temperature) AS avg_temp, stddev_pop(temperature) AS stddev_temp
FROM sensor_readings GROUP BY id
