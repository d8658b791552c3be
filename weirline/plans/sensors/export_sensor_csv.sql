SELECT id, temperature FROM sensor_readings WHERE id = '1009'
