SELECT DISTINCT seq, topic_part, topic_offset, timezone('UTC', message_time) AS message_time, decode(value) AS value
FROM raw_messages
