WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
w AS (
  SELECT seq, event_time, domain, user_is_bot,
         max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 10 MINUTE AS watermark
  FROM v
)
SELECT seq, event_time, domain, user_is_bot, watermark FROM w
WHERE watermark IS NOT NULL AND date_trunc('hour', event_time) + INTERVAL 1 HOUR <= watermark
