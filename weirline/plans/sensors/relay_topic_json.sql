SELECT partition_no, msg_offset, id, temperature,
       concat('{"id":"1009"', ',"temperature":' || temperature, '}') AS message
FROM $decoded_messages WHERE id = '1009'
