-- Access-log messages parsed in DuckDB SQL, one row per distinct message.
-- The tests use it as an independent statement of the click parsing rules.
WITH msgs AS (
  SELECT topic, kafka_partition, msg_offset, any_value(value) AS value, any_value(arrival_ts) AS arrival_ts
  FROM access_log GROUP BY topic, kafka_partition, msg_offset
),
f AS (
  SELECT *, CASE WHEN value = '' THEN ['']
                 WHEN rtrim(value, chr(9)) = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, chr(9)), chr(9)) END AS fl
  FROM msgs
),
g AS (
  SELECT *, len(fl) AS n, fl[1] AS ip_t, fl[2] AS time_t, fl[3] AS req_t, fl[4] AS status_t, fl[5] AS referer_t,
         CASE WHEN fl[3] = '' THEN ['']
              WHEN rtrim(fl[3], ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(fl[3], ' '), ' ') END AS rt
  FROM f
),
h AS (
  SELECT *, rt[2] AS path, string_split(rt[2], '/')[3] AS part3 FROM g
),
i AS (
  SELECT *,
    CASE WHEN path IS NULL THEN NULL
         WHEN starts_with(path, '/class') THEN
           CASE WHEN part3 IS NOT NULL AND contains(part3, '.')
                     AND regexp_full_match(regexp_extract(part3, '(?s)^(.*)\.', 1), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_extract(part3, '(?s)^(.*)\.', 1) AS INTEGER) END
         ELSE 0 END AS cid,
    CASE WHEN regexp_full_match(time_t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(time_t, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN regexp_full_match(status_t, '[+-]?[0-9]+') THEN TRY_CAST(status_t AS INTEGER) END AS st
  FROM h
),
parsed AS (
  SELECT topic, kafka_partition, msg_offset, value, arrival_ts,
    CASE WHEN n < 5 THEN 'too_few_fields' WHEN path IS NULL THEN 'bad_request'
         WHEN cid IS NULL THEN 'bad_course_id' WHEN ts IS NULL THEN 'bad_time'
         WHEN st IS NULL THEN 'bad_status' END AS error,
    ip_t AS ip, ts AS event_time, cid AS course_id, st AS status_code, referer_t AS referer
  FROM i
),
clicks AS (
  SELECT *, CAST(event_time AS DATE) AS day,
    CASE WHEN len(CASE WHEN replace(referer, '//', '/') = '' THEN ['']
                       WHEN rtrim(replace(referer, '//', '/'), '/') = '' THEN []::VARCHAR[]
                       ELSE string_split(rtrim(replace(referer, '//', '/'), '/'), '/') END) > 2
         THEN string_split(replace(referer, '//', '/'), '/')[2] ELSE '' END AS host
  FROM parsed WHERE error IS NULL AND course_id <> 0
)
