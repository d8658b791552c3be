-- Page views with the end of their hour and the largest time that arrived before them.
SELECT *, (floor(ts / 3600)::BIGINT + 1) * 3600000 AS window_end_ms
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM user_behavior
)
WHERE behavior = 'pv' AND ts IS NOT NULL
