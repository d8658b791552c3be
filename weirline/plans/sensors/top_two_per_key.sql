WITH sensors AS (
    SELECT id, coalesce(list(temperature) FILTER (temperature IS NOT NULL), []) AS known
    FROM sensor_readings GROUP BY id
)
SELECT id, row_num, list_sort(known || [0, 0], 'DESC')[row_num] AS top_temperature,
       list_sort(known, 'DESC')[row_num] AS unpadded_temperature
FROM (SELECT *, unnest([1, 2]) AS row_num FROM sensors)
