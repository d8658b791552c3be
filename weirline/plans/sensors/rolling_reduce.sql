SELECT seq, id, ts, max(temperature) OVER (PARTITION BY id ORDER BY seq) AS max_temperature
FROM $temperatures
