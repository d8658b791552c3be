WITH used AS (
    SELECT *, lag(temperature) OVER in_topic_order AS previous_temperature
    FROM $decoded_messages WHERE id IS NOT NULL AND temperature IS NOT NULL
    WINDOW in_topic_order AS (PARTITION BY id ORDER BY append_time, partition_no, msg_offset)
)
SELECT partition_no, msg_offset, 'high' AS alert, id, temperature, previous_temperature
FROM used WHERE temperature > 37
UNION ALL
SELECT partition_no, msg_offset, 'jump', id, temperature, previous_temperature
FROM used WHERE abs(temperature - previous_temperature) > 2
