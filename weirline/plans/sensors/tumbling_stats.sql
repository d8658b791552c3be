SELECT id, window_end_ms, count(*) AS cnt, avg(temperature) AS avg_temp
FROM $timed_readings WHERE overdue_ms < 5000
GROUP BY ALL
