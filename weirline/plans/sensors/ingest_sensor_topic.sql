SELECT * EXCLUDE (append_time) FROM $decoded_messages
