SELECT user_id, ad_id, (floor(ts / 86400)::BIGINT + 1) * 86400000 AS day_end_ms,
       list(seq ORDER BY seq)[101] AS alert_seq, count(*) - 100 AS excess_cnt
FROM ad_click_log WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 100
