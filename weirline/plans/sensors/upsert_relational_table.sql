SELECT id AS sensor_id, arg_max(temperature, seq) AS temperature FROM $temperatures GROUP BY id
