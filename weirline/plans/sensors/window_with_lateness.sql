WITH accepted AS (
    SELECT *, overdue_ms >= 1000 AS is_revision,
           max(temperature) OVER (PARTITION BY id, window_end_ms ORDER BY seq) AS hottest
    FROM $timed_readings WHERE temperature IS NOT NULL AND overdue_ms < 1500
),
firings AS (
    SELECT id, window_end_ms, is_revision, hottest, seq AS fired_at,
           min(seq) OVER (PARTITION BY id, window_end_ms, hottest) AS hottest_seq
    FROM accepted
    QUALIFY is_revision OR seq = max(seq) OVER (PARTITION BY id, window_end_ms, is_revision)
)
SELECT id, window_end_ms,
       row_number() OVER (PARTITION BY id, window_end_ms ORDER BY fired_at) AS firing_no,
       is_revision, hottest_seq AS seq, hottest AS temperature
FROM firings
