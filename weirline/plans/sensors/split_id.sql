SELECT seq, id, ts, substring(id, 1, 2) AS location_no, substring(id, 3) AS area_no
FROM sensor_readings WHERE id IS NOT NULL
