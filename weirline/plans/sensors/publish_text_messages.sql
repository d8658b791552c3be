SELECT seq, 'sensor' AS topic,
       'SensorReading{id=''' || coalesce(id, 'null')
       || ''', timestamp=' || coalesce(ts::VARCHAR, 'null')
       || ', temperature=' || coalesce(temperature::VARCHAR, 'null') || '}' AS message
FROM sensor_readings
