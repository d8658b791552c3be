-- The valid lines of behavior_lines, typed.
WITH split AS (SELECT seq, string_split(line, ',') AS f FROM behavior_lines),
typed AS (
    SELECT seq, TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior,
           TRY_CAST(f[5] AS BIGINT) AS ts
    FROM split
    WHERE regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
      AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[5], '[+-]?[0-9]+')
)
SELECT * FROM typed
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
  AND ts BETWEEN -62135596800 AND 253402300799
