SELECT *, row_number() OVER (PARTITION BY word ORDER BY seq, pos) AS cnt FROM $line_words
