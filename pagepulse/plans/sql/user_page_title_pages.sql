WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
r AS (
  SELECT user_id, page_title, row_number() OVER (PARTITION BY user_id ORDER BY event_time, seq) - 1 AS position
  FROM v
)
SELECT user_id, (position // 1000)::BIGINT AS page, list(page_title ORDER BY position) AS page_titles
FROM r GROUP BY user_id, position // 1000
