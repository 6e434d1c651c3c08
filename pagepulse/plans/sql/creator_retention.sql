WITH v AS (
  SELECT DISTINCT seq, timezone('UTC', event_time) AS event_time, domain, user_name, user_id, user_is_bot, page_id, page_title
  FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
u AS (
  SELECT user_id, CAST(date_trunc('week', min(event_time)) AS DATE) AS cohort_week FROM v
  WHERE user_id <> 0 AND user_id NOT IN (SELECT user_id FROM user_index)
  GROUP BY user_id HAVING NOT bool_or(user_is_bot)
),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM u GROUP BY cohort_week),
w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', event_time) AS DATE) AS week FROM v)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS active_creators
FROM u JOIN w USING (user_id) JOIN s USING (cohort_week)
GROUP BY ALL
