-- For the table `watched` of the enclosing query: each run's first rise and the fall that ends it.
WITH steps AS (
    SELECT *, lag(temperature) OVER (PARTITION BY id ORDER BY ts, seq) AS earlier FROM watched
),
numbered AS (
    SELECT *, count(*) FILTER (temperature < earlier) OVER (PARTITION BY id ORDER BY ts, seq) AS run
    FROM steps
)
SELECT id, first(seq ORDER BY ts, seq) FILTER (temperature > earlier) AS rise_seq,
       min(ts) FILTER (temperature > earlier) AS rise_ms,
       lead(min(ts)) OVER (PARTITION BY id ORDER BY run) AS fall_ms
FROM numbered GROUP BY id, run
