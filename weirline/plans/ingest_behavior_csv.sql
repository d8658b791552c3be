SELECT l.seq, p.seq IS NOT NULL AS is_valid, p.* EXCLUDE (seq),
       make_timestamp(p.ts * 1000000) AS event_time
FROM behavior_lines l LEFT JOIN $parsed_shop_lines p ON p.seq = l.seq
