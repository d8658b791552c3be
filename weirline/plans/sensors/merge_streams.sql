SELECT seq, id, CASE WHEN r.temperature > 37 THEN r.temperature END AS temperature,
       CASE WHEN r.temperature > 37 THEN 'high temperature warning!' ELSE 'normal' END AS message
FROM sensor_readings r WHERE r.temperature IS NOT NULL
