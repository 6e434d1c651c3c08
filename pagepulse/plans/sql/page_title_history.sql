WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
t AS (
  SELECT domain, page_id, page_title, event_time AS since, seq AS from_seq FROM v
  UNION ALL
  SELECT domain, page_id, page_title, timezone('UTC', write_time), NULL FROM page_index
),
c AS (
  SELECT *, row_number() OVER p = 1 OR page_title IS DISTINCT FROM lag(page_title) OVER p AS begins FROM t
  WINDOW p AS (PARTITION BY domain, page_id ORDER BY from_seq NULLS FIRST)
)
SELECT domain, page_id, row_number() OVER p AS version, page_title, since, from_seq,
       row_number() OVER p = count(*) OVER (PARTITION BY domain, page_id) AS is_current
FROM c WHERE begins
WINDOW p AS (PARTITION BY domain, page_id ORDER BY from_seq NULLS FIRST)
