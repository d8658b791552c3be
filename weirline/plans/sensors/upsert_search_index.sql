SELECT id, temperature FROM $decoded_messages WHERE id IS NOT NULL
WINDOW newest_first AS (
    PARTITION BY id ORDER BY append_time DESC, partition_no DESC, msg_offset DESC
)
QUALIFY row_number() OVER newest_first = 1
