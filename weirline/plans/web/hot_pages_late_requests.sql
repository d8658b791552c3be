SELECT * EXCLUDE (high) FROM $page_requests
WHERE (floor(ts / 60000)::BIGINT + 30) * 60000 + 61000 <= high
