-- The second highest value so far is the best that ever lost against the highest before it.
WITH highest AS (
    SELECT seq, id, greatest(max(temperature) OVER so_far, 0) AS best,
           least(greatest(temperature, 0), greatest(max(temperature) OVER earlier, 0)) AS loser
    FROM sensor_readings
    WINDOW so_far AS (PARTITION BY id ORDER BY seq),
           earlier AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
results AS (
    SELECT seq, id, [best, max(loser) OVER (PARTITION BY id ORDER BY seq)] AS top FROM highest
),
changes AS (
    SELECT seq, true AS is_add, id, top FROM results
    UNION ALL
    SELECT seq, false, id, lag(top) OVER (PARTITION BY id ORDER BY seq) FROM results
)
SELECT seq, is_add, unnest([1, 2]) AS row_num, id, unnest(top) AS top_temperature
FROM changes WHERE top IS NOT NULL
