SELECT l.seq, p.seq IS NOT NULL AS is_valid, p.* EXCLUDE (seq)
FROM access_log l LEFT JOIN $parsed_requests p ON p.seq = l.seq
