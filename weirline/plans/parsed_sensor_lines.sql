-- The valid lines of sensor_lines, typed.
SELECT seq, id, ts, temperature FROM $parsed_sensor_fields
WHERE ts IS NOT NULL AND temperature IS NOT NULL
