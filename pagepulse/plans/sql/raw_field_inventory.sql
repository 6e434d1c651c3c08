WITH RECURSIVE r AS (SELECT DISTINCT seq, message_time, decode(value) AS t FROM raw_messages),
f AS (
  SELECT message_time, CAST([] AS VARCHAR[]) AS path, 'OBJECT' AS kind, t::JSON AS j
  FROM r WHERE json_valid(t) AND json_type(t) = 'OBJECT'
  UNION ALL
  SELECT message_time, list_append(o.path, m.key), m.type, m.value
  FROM (SELECT * FROM f WHERE kind = 'OBJECT') o, json_each(o.j) m
)
SELECT path,
  CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
  count(*) AS record_count, min(message_time) AS first_time, max(message_time) AS last_time
FROM f WHERE len(path) > 0
GROUP BY ALL
