WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
)
SELECT 'domain' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT domain, event_time FROM v))::BIGINT AS row_count
UNION ALL SELECT 'hour', (SELECT count(*) FROM (SELECT DISTINCT domain, event_time FROM v))::BIGINT
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM v)::BIGINT
UNION ALL SELECT 'page_by_id', (SELECT count(*) FROM (SELECT DISTINCT domain, page_id FROM v))::BIGINT
UNION ALL SELECT 'domains', (SELECT count(DISTINCT domain) FROM v)::BIGINT
