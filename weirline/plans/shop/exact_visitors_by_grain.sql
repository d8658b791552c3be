-- The exact figures that unique_visitors_approx estimates.
WITH views AS (
    SELECT user_id, window_end_ms, (floor(ts / 86400)::BIGINT + 1) * 86400000 AS day_end_ms
    FROM $shop_views WHERE user_id IS NOT NULL
)
SELECT 'hour' AS grain, window_end_ms, count(DISTINCT user_id) AS approx_cnt FROM views GROUP BY ALL
UNION ALL
SELECT 'day', day_end_ms, count(DISTINCT user_id) FROM views GROUP BY ALL
UNION ALL
SELECT DISTINCT 'to_date', day_end_ms, count(DISTINCT user_id) OVER (ORDER BY day_end_ms) FROM views
