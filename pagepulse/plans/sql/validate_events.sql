WITH e AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
)
SELECT *, cardinality(missing_fields) = 0 AS is_valid FROM (
  SELECT *, list_filter([
    CASE WHEN event_time IS NULL THEN 'event_time' END,
    CASE WHEN domain IS NULL THEN 'domain' END,
    CASE WHEN user_name IS NULL THEN 'user_name' END,
    CASE WHEN user_is_bot IS NULL THEN 'user_is_bot' END,
    CASE WHEN page_id IS NULL THEN 'page_id' END,
    CASE WHEN page_title IS NULL THEN 'page_title' END], lambda x: x IS NOT NULL) AS missing_fields
  FROM e)
