SELECT seq, user_id, ts, ip, lag(seq) OVER attempts AS previous_seq,
       lag(ts) OVER attempts AS previous_ts
FROM login_log WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY status = 'fail' AND lag(status) OVER attempts = 'fail' AND ts - previous_ts <= 2
