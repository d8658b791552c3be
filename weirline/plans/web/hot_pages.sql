WITH in_windows AS (
    SELECT url, high, (floor(ts / 60000)::BIGINT + unnest(range(1, 31))) * 60000 AS window_end_ms
    FROM $page_requests
),
counts AS (
    SELECT window_end_ms, url, count(*) AS cnt
    FROM in_windows WHERE high IS NULL OR window_end_ms + 61000 > high
    GROUP BY ALL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, url)::INT AS row_num,
       url, cnt
FROM counts QUALIFY row_num <= 3
