SELECT seq, id, ts, temperature FROM sensor_readings WHERE id = '1001'
