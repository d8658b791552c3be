-- Each message once, with the JSON members of its payload. Outside strings, DuckDB's parser also
-- takes trailing commas, NaN and Infinity, which standard JSON does not.
WITH objects AS (
    SELECT DISTINCT partition_no, msg_offset, append_time,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]')
                     AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                                            '(?i),\s*[}\]]|nan|inf')
                THEN payload END AS document
    FROM sensor_messages
),
members AS (
    SELECT *, list_reverse(json_keys(document)) AS names,
           list_reverse(json_extract(document, '$.*')) AS contents,
           contents[list_position(names, 'id')] AS id,
           contents[list_position(names, 'ts')] AS ts,
           contents[list_position(names, 'temperature')] AS temperature
    FROM objects
)
SELECT *, coalesce(json_type(id), 'NULL') IN ('NULL', 'VARCHAR')
          AND (coalesce(json_type(ts), 'NULL') = 'NULL'
               OR json_type(ts) LIKE '%BIGINT' AND TRY_CAST(ts AS BIGINT) IS NOT NULL)
          AND (coalesce(json_type(temperature), 'NULL') = 'NULL'
               OR json_type(temperature) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  AND coalesce(isfinite(TRY_CAST(temperature AS DOUBLE)), false)) AS is_typed
FROM members
