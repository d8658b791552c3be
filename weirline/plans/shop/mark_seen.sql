SELECT *, row_number() OVER (PARTITION BY slot ORDER BY seq) > 1 AS seen
FROM (SELECT seq, user_id, $user_slot AS slot FROM user_behavior WHERE user_id IS NOT NULL)
