WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
latest AS (
  SELECT user_id, arg_max(user_name, seq) AS user_name, arg_max(event_time, seq) AS event_time,
         arg_max(page_id, seq) AS page_id, arg_max(page_title, seq) AS page_title, max(seq) AS seq
  FROM v GROUP BY user_id
)
SELECT * FROM latest
