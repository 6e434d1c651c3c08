WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
)
SELECT 'media.lexipedia.example' AS domain,
       (SELECT count(DISTINCT page_id) FROM v WHERE domain = 'media.lexipedia.example')::BIGINT AS article_count
