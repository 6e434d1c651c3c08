WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
n AS (SELECT domain, page_id, arg_max(page_title, seq) AS page_title FROM v GROUP BY domain, page_id),
o AS (SELECT DISTINCT domain, page_id, page_title FROM page_index)
SELECT coalesce(n.domain, o.domain) AS domain, coalesce(n.page_id, o.page_id) AS page_id,
       CASE WHEN n.domain IS NOT NULL THEN n.page_title ELSE o.page_title END AS page_title,
       n.domain IS NOT NULL AS from_events
FROM n FULL OUTER JOIN o ON n.domain = o.domain AND n.page_id = o.page_id
