SELECT item_id, (floor(ts / 300)::BIGINT + step) * 300000 AS window_end_ms, count(*) AS cnt
FROM (SELECT item_id, ts, unnest(range(1, 13)) AS step FROM $shop_views WHERE item_id IS NOT NULL)
GROUP BY ALL
