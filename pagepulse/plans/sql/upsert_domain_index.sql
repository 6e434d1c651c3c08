WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
n AS (SELECT DISTINCT domain FROM v),
o AS (SELECT DISTINCT domain FROM domain_index)
SELECT coalesce(n.domain, o.domain) AS domain, o.domain IS NOT NULL AS in_index
FROM n FULL OUTER JOIN o ON n.domain = o.domain
