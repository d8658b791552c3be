SELECT word, count(*) AS cnt FROM $line_words GROUP BY word
