SELECT DISTINCT partition_no, msg_offset, make_timestamp(epoch_us(append_time)) AS append_time,
       payload
FROM sensor_messages
