SELECT *, row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) AS cnt
FROM (SELECT DISTINCT partition_no, msg_offset FROM sensor_messages)
