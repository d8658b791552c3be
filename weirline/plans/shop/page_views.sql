SELECT 'pv' AS label, (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end_ms, count(*) AS cnt
FROM $parsed_shop_lines WHERE behavior = 'pv'
GROUP BY ALL
