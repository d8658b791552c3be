SELECT id, list_reverse(list(temperature ORDER BY seq DESC)[:3]) AS recent_temps,
       count(*) FILTER (temperature > 37) AS high_cnt,
       count(*) FILTER (temperature <= 37) AS low_cnt, max(temperature) AS max_temperature
FROM $temperatures GROUP BY id
