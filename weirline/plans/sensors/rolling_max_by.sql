WITH so_far AS (
    SELECT *, max(temperature) OVER (PARTITION BY id ORDER BY seq) AS max_temperature
    FROM $temperatures
)
SELECT seq, id, first_value(ts) OVER (PARTITION BY id, max_temperature ORDER BY seq) AS max_ts,
       max_temperature
FROM so_far
