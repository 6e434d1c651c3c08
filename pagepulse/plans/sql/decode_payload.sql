SELECT DISTINCT seq, decode(value) AS value FROM raw_messages
