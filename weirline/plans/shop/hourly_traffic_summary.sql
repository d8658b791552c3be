WITH views AS $shop_views,
hours AS (
    SELECT window_end_ms, count(*) AS pv_cnt, count(DISTINCT user_id) AS uv_cnt
    FROM views GROUP BY ALL
),
tops AS (
    SELECT window_end_ms, item_id AS top_item_id, count(*) AS top_item_cnt
    FROM views WHERE item_id IS NOT NULL
    GROUP BY window_end_ms, item_id
    QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id) = 1
)
SELECT * FROM hours LEFT JOIN tops USING (window_end_ms)
