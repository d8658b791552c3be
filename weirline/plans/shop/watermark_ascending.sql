SELECT seq, ts, max(ts) OVER earlier AS max_ts_before, max_ts_before - ts AS behind_seconds
FROM user_behavior
WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY ts < max_ts_before
