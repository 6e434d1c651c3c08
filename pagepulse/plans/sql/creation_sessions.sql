WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS t, domain, user_id FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
b AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) > INTERVAL 30 MINUTE, true) AS begins FROM v
),
s AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t, seq) AS n FROM b
)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS page_count, count(DISTINCT domain) AS domain_count
FROM s GROUP BY user_id, n
