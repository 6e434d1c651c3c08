WITH e AS (
  SELECT DISTINCT seq, event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
),
m AS (
  SELECT unnest([
    CASE WHEN event_time IS NULL THEN 'event_time' END,
    CASE WHEN domain IS NULL THEN 'domain' END,
    CASE WHEN user_name IS NULL THEN 'user_name' END,
    CASE WHEN user_is_bot IS NULL THEN 'user_is_bot' END,
    CASE WHEN page_id IS NULL THEN 'page_id' END,
    CASE WHEN page_title IS NULL THEN 'page_title' END]) AS field
  FROM e
)
SELECT field, count(*)::BIGINT AS rejected_count FROM m WHERE field IS NOT NULL GROUP BY field
