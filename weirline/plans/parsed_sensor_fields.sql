-- Each field of sensor_lines converted on its own; null where that fails.
SELECT seq, line, f AS fields, f[1] AS id,
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
       CASE WHEN regexp_full_match(f[3], ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(TRY_CAST(f[3] AS DOUBLE))
            THEN TRY_CAST(f[3] AS DOUBLE) END AS temperature
FROM (SELECT seq, line, string_split(line, ',') AS f FROM sensor_lines WHERE line IS NOT NULL)
