SELECT seq, window_end_ms, count(*) OVER so_far AS pv_cnt,
       count(DISTINCT user_id) OVER so_far AS uv_cnt
FROM $shop_views
WINDOW so_far AS (PARTITION BY window_end_ms ORDER BY seq)
