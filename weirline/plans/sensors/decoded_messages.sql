-- Each message once, with its reading if it is valid.
SELECT partition_no, msg_offset, append_time, document IS NOT NULL AND is_typed AS is_valid,
       CASE WHEN is_valid THEN json_extract_string(id, '$') END AS id,
       CASE WHEN is_valid THEN TRY_CAST(ts AS BIGINT) END AS ts,
       CASE WHEN is_valid THEN TRY_CAST(temperature AS DOUBLE) END AS temperature
FROM $inspected_messages
