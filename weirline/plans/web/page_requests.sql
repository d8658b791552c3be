-- Page requests with the largest time among the valid lines before them.
SELECT *
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM $parsed_requests
)
WHERE http_method = 'GET' AND NOT regexp_matches(url, '[.](css|js|png|ico)\z')
