SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq) AS ordinal, seq,
       count(*) OVER last_ten AS cnt, avg(temperature) OVER last_ten AS avg_temp
FROM $temperatures
WINDOW last_ten AS (PARTITION BY id ORDER BY seq ROWS 9 PRECEDING)
QUALIFY ordinal % 2 = 0
