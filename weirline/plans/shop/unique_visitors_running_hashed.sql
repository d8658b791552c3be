SELECT seq, 'uv' AS label, (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end_ms,
       count(DISTINCT slot) OVER (ORDER BY seq) AS cnt
FROM (SELECT *, $user_slot AS slot FROM $parsed_shop_lines WHERE behavior = 'pv')
