-- The readings that have both a sensor and a temperature.
SELECT * FROM sensor_readings WHERE id IS NOT NULL AND temperature IS NOT NULL
