SELECT seq, id, ts, temperature, arrival_ms FROM sensor_readings
