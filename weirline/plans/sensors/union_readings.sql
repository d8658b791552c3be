SELECT seq, id, ts, temperature FROM sensor_readings
UNION ALL
SELECT seq, id, ts, temperature FROM sensor_readings WHERE temperature IS NOT NULL
