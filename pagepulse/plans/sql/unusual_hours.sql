WITH v AS (
  SELECT DISTINCT seq, domain, date_trunc('hour', timezone('UTC', event_time)) AS h FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
c AS (SELECT domain, h, count(*) AS n FROM v GROUP BY ALL),
u AS (
  SELECT c.domain, c.h, c.n, (list_sort(list(coalesce(b.n, 0))))[4] AS usual
  FROM c CROSS JOIN range(1, 8) d(k) LEFT JOIN c b ON b.domain = c.domain AND b.h = c.h - to_days(CAST(k AS INT))
  WHERE c.h >= (SELECT min(h) FROM c) + INTERVAL 168 HOUR
  GROUP BY ALL
)
SELECT domain, h AS time_start, n AS page_count, usual AS usual_count FROM u WHERE n >= 5 AND n > 3 * usual
