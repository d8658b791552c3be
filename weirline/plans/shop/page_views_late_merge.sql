SELECT window_end_ms, count(*) AS cnt, max(seq) AS last_seq FROM $shop_views GROUP BY ALL
