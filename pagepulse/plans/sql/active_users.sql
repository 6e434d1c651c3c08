WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
)
SELECT user_id, arg_max(user_name, seq) AS user_name, count(*)::BIGINT AS page_count
FROM v WHERE event_time BETWEEN TIMESTAMP '2025-02-10 00:00:00' AND TIMESTAMP '2025-02-11 12:00:00'
GROUP BY user_id
