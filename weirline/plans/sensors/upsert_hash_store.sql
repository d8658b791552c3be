SELECT 'sensor_temperature' AS hash_name, id AS field_name,
       arg_max(temperature, seq)::VARCHAR AS field_value
FROM $temperatures GROUP BY id
