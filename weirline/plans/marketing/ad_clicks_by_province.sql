SELECT province, (floor(ts / 300)::BIGINT + step) * 300000 AS window_end_ms, count(*) AS cnt
FROM (SELECT *, unnest(range(1, 13)) AS step FROM ad_click_log WHERE ts IS NOT NULL)
GROUP BY ALL
