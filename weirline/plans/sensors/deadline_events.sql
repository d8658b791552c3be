SELECT id, 'EVENT_TIME' AS time_domain, ts + 10 AS fire_ms
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL
UNION
SELECT id, 'PROCESSING_TIME', arrival_ms + 1000 FROM sensor_readings WHERE id IS NOT NULL
