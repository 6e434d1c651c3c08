WITH r AS (SELECT DISTINCT seq, timezone('UTC', message_time) AS message_time, decode(value) AS t FROM raw_messages),
d AS (
  SELECT seq, message_time, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS j FROM r
),
f AS (
  SELECT seq, message_time,
    CASE WHEN json_type(j, '$.meta.dt') = 'VARCHAR' THEN json_extract_string(j, '$.meta.dt') END AS dt,
    CASE WHEN json_type(j, '$.meta.domain') = 'VARCHAR' THEN json_extract_string(j, '$.meta.domain') END AS domain,
    CASE WHEN json_type(j, '$.performer.user_text') = 'VARCHAR' THEN json_extract_string(j, '$.performer.user_text') END AS user_name,
    CASE WHEN json_type(j, '$.performer.user_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.performer.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(j, '$.performer.user_is_bot') = 'BOOLEAN' THEN CAST(json_extract(j, '$.performer.user_is_bot') AS BOOLEAN) END AS user_is_bot,
    CASE WHEN json_type(j, '$.page_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.page_id') AS BIGINT) END AS page_id,
    CASE WHEN json_type(j, '$.page_title') = 'VARCHAR' THEN json_extract_string(j, '$.page_title') END AS page_title
  FROM d
),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(dt, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})') THEN
      try_strptime(substr(dt, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_microseconds(CAST(left(rpad(regexp_extract(dt, '\.(\d+)', 1), 6, '0'), 6) AS BIGINT))
      - CASE WHEN dt LIKE '%Z' THEN INTERVAL 0 MINUTE
             ELSE to_minutes((CASE WHEN substr(dt, -6, 1) = '-' THEN -1 ELSE 1 END)
                             * (CAST(substr(dt, -5, 2) AS INT) * 60 + CAST(substr(dt, -2, 2) AS INT))) END
    END AS event_time
  FROM f
),
d2 AS (
  SELECT domain, epoch_us(message_time) - epoch_us(event_time) AS delay FROM t
  WHERE event_time IS NOT NULL AND domain IS NOT NULL AND user_name IS NOT NULL
    AND user_is_bot IS NOT NULL AND page_id IS NOT NULL AND page_title IS NOT NULL
),
o AS (
  SELECT domain, delay, row_number() OVER (PARTITION BY domain ORDER BY delay) AS place,
         count(*) OVER (PARTITION BY domain) AS n
  FROM d2
)
SELECT domain, count(*) AS event_count,
       min(delay) FILTER (WHERE place * 100 >= n * 50) / 1e6 AS median_seconds,
       min(delay) FILTER (WHERE place * 100 >= n * 99) / 1e6 AS p99_seconds,
       max(delay) / 1e6 AS max_seconds
FROM o GROUP BY domain
