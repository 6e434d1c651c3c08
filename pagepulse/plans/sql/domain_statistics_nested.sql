WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
w AS (SELECT * FROM v WHERE event_time >= TIMESTAMP '2025-03-02 12:00:00' AND event_time < TIMESTAMP '2025-03-02 18:00:00'),
c AS (SELECT date_trunc('hour', event_time) AS h, domain, count(*)::BIGINT AS n FROM w GROUP BY ALL)
SELECT strftime(h, '%H:%M') AS time_start, strftime(h + INTERVAL 1 HOUR, '%H:%M') AS time_end,
       list(map([domain], [n]) ORDER BY domain) AS statistics
FROM c GROUP BY h ORDER BY h
