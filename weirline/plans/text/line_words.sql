-- Every word with its position. Empty pieces after the last other one are no words.
WITH pieces AS (
    SELECT seq, line, unnest(range(len(f)))::INT AS pos, unnest(f) AS word
    FROM (SELECT seq, line, string_split(line, ' ') AS f FROM text_lines)
)
SELECT seq, pos, word FROM pieces
QUALIFY line = '' OR pos <= max(pos) FILTER (word <> '') OVER (PARTITION BY seq)
