SELECT DISTINCT window_end_ms,
       count(DISTINCT slot) OVER (PARTITION BY window_end_ms) AS slot_cnt,
       count(DISTINCT slot) OVER (ORDER BY window_end_ms) AS cumulative_slot_cnt
FROM (SELECT window_end_ms, $user_slot AS slot FROM $shop_views WHERE user_id IS NOT NULL)
