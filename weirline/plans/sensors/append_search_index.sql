SELECT seq, 'sensor' AS index_name,
       '{' || concat_ws(',', '"id":' || to_json(id), '"ts":' || ts,
                        '"temperature":' || temperature) || '}' AS document
FROM sensor_readings
