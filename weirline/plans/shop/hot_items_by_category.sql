WITH counts AS (
    SELECT (floor(ts / 300)::BIGINT + step) * 300000 AS window_end_ms, category_id, item_id,
           count(*) AS cnt
    FROM (SELECT category_id, item_id, ts, unnest(range(1, 13)) AS step FROM $shop_views)
    WHERE item_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_end_ms, category_id, (row_number() OVER by_views)::INT AS row_num, item_id, cnt
FROM counts
WINDOW by_views AS (PARTITION BY window_end_ms, category_id ORDER BY cnt DESC, item_id)
QUALIFY row_num <= 5
