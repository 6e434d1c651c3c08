WITH v AS (
  SELECT domain, page_id, max_by(page_title, seq) AS page_title FROM page_creations
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
  GROUP BY ALL
),
p AS (
  SELECT * FROM v
  UNION ALL
  SELECT DISTINCT domain, page_id, page_title FROM page_index ANTI JOIN v USING (domain, page_id)
)
SELECT page_title, count(*) AS page_count FROM p WHERE page_title IS NOT NULL
GROUP BY page_title HAVING count(*) * 10000 > (SELECT count(*) FROM p)
