WITH kept AS (
    SELECT *, $user_slot AS slot FROM $shop_views
    WHERE high IS NULL OR window_end_ms > high * 1000
),
flagged AS (
    SELECT *, user_id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY slot) AS is_new_slot
    FROM kept
)
SELECT seq, window_end_ms, count(*) OVER in_hour AS pv_cnt,
       count(DISTINCT user_id) OVER in_hour AS uv_cnt,
       count(*) FILTER (is_new_slot) OVER (ORDER BY seq) AS slot_cnt
FROM flagged
WINDOW in_hour AS (PARTITION BY window_end_ms ORDER BY seq)
