WITH results AS (
    SELECT seq, id, count(*) OVER so_far AS cnt, avg(temperature) OVER so_far AS avg_temp
    FROM sensor_readings WHERE id IS NOT NULL
    WINDOW so_far AS (PARTITION BY id ORDER BY seq)
)
SELECT seq, true AS is_add, id, cnt, avg_temp FROM results
UNION ALL
SELECT seq, false, id, cnt - 1, lag(avg_temp) OVER (PARTITION BY id ORDER BY seq)
FROM results QUALIFY cnt > 1
