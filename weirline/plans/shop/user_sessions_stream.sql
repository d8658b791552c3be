WITH marked AS (
    SELECT *,
           coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) > 60, true) AS opens
    FROM user_behavior WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit FROM marked
)
SELECT user_id, min(ts) * 1000 AS session_start_ms, (max(ts) + 60) * 1000 AS session_end_ms,
       count(*) AS cnt, count(*) FILTER (behavior = 'pv') AS pv_cnt
FROM numbered GROUP BY user_id, visit
