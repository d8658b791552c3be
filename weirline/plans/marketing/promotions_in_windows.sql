-- Each promotion event once per window, with the largest time that arrived before it.
SELECT channel, behavior, high,
       (floor(ts / 5000)::BIGINT + unnest(range(1, 721))) * 5000 AS window_end_ms
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM marketing_events
)
WHERE ts IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
