SELECT * FROM $parsed_sensor_lines
