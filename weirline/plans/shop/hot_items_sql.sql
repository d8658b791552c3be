SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id)::INT AS row_num,
       item_id, cnt
FROM $sliding_count QUALIFY row_num <= 5
