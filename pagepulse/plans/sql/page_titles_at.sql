WITH m AS (
  SELECT seq, decode(value) AS t FROM event_messages
),
j AS (SELECT DISTINCT seq, t::JSON AS j FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
e AS (
  SELECT seq, try_strptime(json_extract_string(j, '$.event_time'), '%Y-%m-%dT%H:%M:%S.%gZ') AS event_time,
    json_extract_string(j, '$.domain') AS domain, CAST(json_extract(j, '$.page_id') AS BIGINT) AS page_id,
    json_extract_string(j, '$.page_title') AS page_title
  FROM j
  WHERE json_extract_string(j, '$.user_name') IS NOT NULL AND json_extract_string(j, '$.user_is_bot') IS NOT NULL
),
c AS (
  SELECT * FROM e WHERE event_time IS NOT NULL AND domain IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
h AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, page_id, page_title FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
f AS (
  SELECT c.seq, max_by(struct_pack(title := h.page_title), struct_pack(t := h.event_time, s := h.seq)) AS found
  FROM c JOIN h ON h.domain = c.domain AND h.page_id = c.page_id AND h.event_time < c.event_time
  GROUP BY c.seq
)
SELECT c.seq, c.event_time, c.domain, c.page_id, c.page_title,
  CASE WHEN found IS NOT NULL THEN found.title ELSE p.page_title END AS previous_title,
  found IS NOT NULL OR p.domain IS NOT NULL AS existed
FROM c LEFT JOIN f USING (seq) LEFT JOIN (SELECT DISTINCT domain, page_id, page_title FROM page_index) p USING (domain, page_id)
