SELECT *, CASE WHEN temperature > 37 THEN 'high' ELSE 'low' END AS route FROM $parsed_sensor_lines
