SELECT partition_no, msg_offset,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN NOT list_has_all(['id', 'ts', 'temperature'], names) THEN 'unknown_member'
            WHEN NOT is_typed THEN 'wrong_type'
            ELSE 'ok' END AS verdict
FROM $inspected_messages
