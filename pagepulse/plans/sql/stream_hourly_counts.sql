WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS time_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS time_end,
       domain, count(*)::BIGINT AS page_count, count(*) FILTER (WHERE user_is_bot)::BIGINT AS bot_count
FROM v GROUP BY ALL
