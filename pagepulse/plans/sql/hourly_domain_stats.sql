WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
c AS (
  SELECT date_trunc('hour', event_time) AS h, domain, count(*)::BIGINT AS n,
         count(*) FILTER (WHERE user_is_bot)::BIGINT AS b
  FROM v GROUP BY ALL
),
s AS (
  SELECT h AS time_start, h + INTERVAL 1 HOUR AS time_end, false AS bots_only,
         map_from_entries(list({'k': domain, 'v': n} ORDER BY domain)) AS statistics
  FROM c GROUP BY h
  UNION ALL
  SELECT h, h + INTERVAL 1 HOUR, true,
         map_from_entries(coalesce(list({'k': domain, 'v': b} ORDER BY domain) FILTER (WHERE b > 0), []))
  FROM c GROUP BY h
)
SELECT * FROM s
