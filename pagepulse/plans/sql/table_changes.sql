WITH r AS (
  SELECT domain, page_id, max_by(page_title, seq) AS title, true AS here FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
  GROUP BY domain, page_id
),
s AS (SELECT DISTINCT domain, page_id, page_title AS title, true AS here FROM page_index)
SELECT domain, page_id,
  CASE WHEN s.here IS NULL THEN 'added' WHEN r.here IS NULL THEN 'removed' ELSE 'changed' END AS change,
  s.title AS old_title, r.title AS new_title
FROM s FULL JOIN r USING (domain, page_id)
WHERE s.here IS NULL OR r.here IS NULL OR s.title IS DISTINCT FROM r.title
