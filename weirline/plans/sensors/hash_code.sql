WITH with_units AS (
    SELECT *, flatten(list_transform(
        list_transform(regexp_extract_all(id, '(?s).'), lambda c: unicode(c)::BIGINT),
        lambda c: CASE WHEN c < 65536 THEN [c]
                       ELSE [55296 + (c - 65536) // 1024, 56320 + c % 1024] END
    )) AS units
    FROM sensor_readings
),
hashed AS (
    SELECT *, list_reduce([0::BIGINT] || units, lambda h, c: (h * 31 + c) % 4294967296) AS h
    FROM with_units
)
SELECT seq, id, ts,
       CASE WHEN id IS NOT NULL THEN ((h * 13 + 2147483648) % 4294967296 - 2147483648)::INT END
           AS hash_code
FROM hashed
