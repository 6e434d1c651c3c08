WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
w AS (SELECT * FROM v WHERE event_time >= TIMESTAMP '2025-03-02 12:00:00' AND event_time < TIMESTAMP '2025-03-02 18:00:00')
SELECT TIMESTAMP '2025-03-02 12:00:00' AS time_start, TIMESTAMP '2025-03-02 18:00:00' AS time_end,
       domain, count(*)::BIGINT AS created_by_bots
FROM w WHERE user_is_bot GROUP BY domain
