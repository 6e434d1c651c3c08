WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
p AS (
  SELECT coalesce(
    (SELECT min(page_id) FROM (SELECT page_id FROM v GROUP BY page_id HAVING count(DISTINCT domain) >= 2)),
    (SELECT arg_min(page_id, seq) FROM v)) AS pid
),
m AS (
  SELECT v.page_id, arg_max(page_title, seq) AS page_title, domain
  FROM v JOIN p ON v.page_id = p.pid GROUP BY v.page_id, domain
)
SELECT page_id, page_title, domain FROM m ORDER BY domain
