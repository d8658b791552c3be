SELECT id, (n + 9) // 10 AS block_no, min(seq) AS first_seq, max(seq) AS last_seq,
       avg(temperature) AS avg_temp
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM $temperatures)
GROUP BY 1, 2 HAVING count(*) = 10
