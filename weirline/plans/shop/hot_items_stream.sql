WITH in_windows AS (
    SELECT item_id, high, (floor(ts / 300)::BIGINT + unnest(range(1, 13))) * 300 AS window_end
    FROM $shop_views WHERE item_id IS NOT NULL
),
counts AS (
    SELECT window_end * 1000 AS window_end_ms, item_id, count(*) AS cnt
    FROM in_windows WHERE high IS NULL OR window_end > high
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id)::INT AS row_num,
       item_id, cnt
FROM counts QUALIFY row_num <= 5
