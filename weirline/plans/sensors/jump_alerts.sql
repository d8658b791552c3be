SELECT seq, id, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS previous_temperature,
       temperature
FROM $temperatures QUALIFY abs(temperature - previous_temperature) > 2
