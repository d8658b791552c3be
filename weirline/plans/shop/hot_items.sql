WITH counts AS (
    SELECT (floor(ts / 300)::BIGINT + step) * 300000 AS window_end_ms, item_id, count(*) AS cnt
    FROM (SELECT *, unnest(range(1, 13)) AS step FROM $parsed_shop_lines WHERE behavior = 'pv')
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id)::INT AS row_num,
       item_id, cnt
FROM counts QUALIFY row_num <= 5
