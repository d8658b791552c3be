WITH visits AS (
    SELECT DISTINCT user_id, window_end_ms, min(window_end_ms) OVER (PARTITION BY user_id) AS since
    FROM $shop_views WHERE user_id IS NOT NULL
),
hours AS (
    SELECT window_end_ms, count(*) AS uv_cnt, count(*) FILTER (since = window_end_ms) AS new_cnt
    FROM visits GROUP BY window_end_ms
)
SELECT *, sum(new_cnt) OVER (ORDER BY window_end_ms)::BIGINT AS cumulative_cnt FROM hours
