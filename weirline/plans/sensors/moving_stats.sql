SELECT seq, id, make_timestamp(floor(ts / 1000)::BIGINT * 1000000) AS event_time,
       count(*) OVER last_three AS cnt, avg(temperature) OVER last_three AS avg_temp
FROM sensor_readings WHERE id IS NOT NULL AND ts IS NOT NULL
WINDOW last_three AS (PARTITION BY id ORDER BY floor(ts / 1000), seq ROWS 2 PRECEDING)
