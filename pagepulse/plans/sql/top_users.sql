WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
w AS (SELECT * FROM v WHERE event_time BETWEEN TIMESTAMP '2025-03-02 11:00:00' AND TIMESTAMP '2025-03-02 17:00:00')
SELECT user_id, arg_max(user_name, seq) AS user_name,
       TIMESTAMP '2025-03-02 11:00:00' AS time_start, TIMESTAMP '2025-03-02 17:00:00' AS time_end,
       list(page_title ORDER BY event_time, seq) AS page_titles, count(*)::BIGINT AS page_count
FROM w GROUP BY user_id
ORDER BY page_count DESC, user_id
LIMIT 20
