SELECT id, delay_ms, count(*) FILTER (overdue_ms < delay_ms) AS on_time_cnt,
       count(*) FILTER (overdue_ms - delay_ms BETWEEN 0 AND 499) AS revision_cnt,
       count(*) FILTER (overdue_ms - delay_ms >= 500) AS late_cnt
FROM (SELECT *, unnest([0, 1000, 5000])::BIGINT AS delay_ms FROM $timed_readings)
GROUP BY id, delay_ms
