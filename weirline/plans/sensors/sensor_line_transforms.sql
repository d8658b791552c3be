WITH lines AS $parsed_sensor_fields,
pieces AS (
    SELECT seq, line, unnest(range(len(fields)))::INT AS pos, unnest(fields) AS piece FROM lines
)
SELECT seq, 'length' AS kind, 0 AS pos,
       length(regexp_replace(line, '[\x{10000}-\x{10FFFF}]', '..', 'g'))::VARCHAR AS content
FROM lines
UNION ALL
SELECT seq, 'field', pos, piece FROM pieces
QUALIFY line = '' OR pos <= max(pos) FILTER (piece <> '') OVER (PARTITION BY seq)
UNION ALL
SELECT seq, 'high', 0, line FROM lines WHERE temperature > 37
