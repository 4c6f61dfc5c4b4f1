"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain SQL query over views named like the stored tables
(``page_views``, ``sensor_readings``, ...).  The test suite runs them in
DuckDB over the same Parquet files and compares the rows with the Spark jobs,
an independent check of the distributed plans.  Windows are ``[start, end)``
in epoch milliseconds; ``ts - (ts % n + n) % n`` is the floor to a multiple
of ``n`` for any sign.
"""

CLICKS_PER_USER_SQL = """
SELECT user_id, count(url) AS total, count(*) AS views FROM page_views GROUP BY user_id
"""

COUNT_AND_MEAN_PER_SENSOR_SQL = """
SELECT id, count(*) AS count, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY id
"""

MEAN_PER_SENSOR_SQL = """
SELECT id, avg(temperature) AS avg_temp FROM sensor_readings GROUP BY id
"""

URL_VIEWS_PER_10S_SQL = """
SELECT url, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS window_start,
       ts_ms - (ts_ms % 10000 + 10000) % 10000 + 10000 AS window_end, count(*) AS views
FROM page_views WHERE url IS NOT NULL GROUP BY ALL
"""

URL_VIEWS_PER_1S_SQL = """
SELECT url, ts_ms - (ts_ms % 1000 + 1000) % 1000 AS window_start,
       ts_ms - (ts_ms % 1000 + 1000) % 1000 + 1000 AS window_end, count(*) AS views
FROM page_views WHERE url IS NOT NULL GROUP BY ALL
"""

READINGS_PER_15S_SQL = """
SELECT id, ts_ms - (ts_ms % 15000 + 15000) % 15000 AS window_start,
       ts_ms - (ts_ms % 15000 + 15000) % 15000 + 15000 AS window_end, count(*) AS count
FROM sensor_readings GROUP BY ALL
"""

FULL_WINDOW_ROW_COUNTS_SQL = """
SELECT id, ts_ms - (ts_ms % 15000 + 15000) % 15000 + 15000 AS window_end, count(*) AS count
FROM sensor_readings GROUP BY ALL
"""

SENSOR_15S_STATS_SQL = """
SELECT id, ts_ms - (ts_ms % 15000 + 15000) % 15000 AS window_start,
       ts_ms - (ts_ms % 15000 + 15000) % 15000 + 15000 AS window_end, count(*) AS count,
       avg(temperature) AS avg_temp, min(temperature) AS min_temp, max(temperature) AS max_temp
FROM sensor_readings GROUP BY ALL
"""

SLIDING_VISITORS_SQL = """
SELECT window_start, window_start + 10000 AS window_end, count(DISTINCT user_id) AS uv
FROM (SELECT user_id,
             unnest(range(ts_ms - (ts_ms % 2000 + 2000) % 2000 - 8000,
                          ts_ms - (ts_ms % 2000 + 2000) % 2000 + 1, 2000)) AS window_start
      FROM page_views)
GROUP BY window_start
"""

SLIDING_VIEWS_PER_VISITOR_SQL = """
SELECT window_start, window_start + 10000 AS window_end, count(*) AS pv,
       count(DISTINCT user_id) AS uv, CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS pv_per_uv
FROM (SELECT user_id,
             unnest(range(ts_ms - (ts_ms % 2000 + 2000) % 2000 - 8000,
                          ts_ms - (ts_ms % 2000 + 2000) % 2000 + 1, 2000)) AS window_start
      FROM page_views)
GROUP BY window_start
"""

TOP_TWO_URLS_PER_WINDOW_SQL = """
WITH counts AS (
  SELECT window_start, url, count(*) AS views
  FROM (SELECT url,
               unnest(range(ts_ms - (ts_ms % 5000 + 5000) % 5000 - 5000,
                            ts_ms - (ts_ms % 5000 + 5000) % 5000 + 1, 5000)) AS window_start
        FROM page_views WHERE url IS NOT NULL)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, url) AS r
  FROM counts)
SELECT window_start, window_start + 10000 AS window_end, CAST(r AS INTEGER) AS rank, url, views
FROM ranked WHERE r <= 2
"""

TRAFFIC_PER_10S_SQL = """
WITH w AS (SELECT user_id, url, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS window_start
           FROM page_views),
totals AS (SELECT window_start, count(*) AS pv, count(DISTINCT user_id) AS uv
           FROM w GROUP BY window_start),
per_url AS (SELECT window_start, url, count(*) AS views FROM w WHERE url IS NOT NULL GROUP BY ALL),
best AS (SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, url) AS r
         FROM per_url)
SELECT t.window_start, t.window_start + 10000 AS window_end, t.pv, t.uv,
       CAST(t.pv AS DOUBLE) / t.uv AS pv_per_uv, b.url AS top_url,
       coalesce(b.views, 0) AS top_views
FROM totals t LEFT JOIN best b ON t.window_start = b.window_start AND b.r = 1
"""

FEED_PAIRS_SQL = """
SELECT l.key, l.ts_ms AS left_ts, r.ts_ms AS right_ts
FROM left_feed l JOIN right_feed r ON l.key = r.key
"""

_CLASSIFIED_CLICKS = """
WITH c AS (
  SELECT seq, user_id, url, ts_ms, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS window_start,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_views WHERE url IS NOT NULL),
k AS (
  SELECT *, window_start + 10000 AS window_end,
         CASE WHEN m IS NULL OR m < window_start + 12000 THEN 'on_time'
              WHEN m < window_start + 72000 THEN 'late' ELSE 'dropped' END AS cls
  FROM c)
"""

LATENESS_AUDIT_SQL = _CLASSIFIED_CLICKS + """
SELECT url, window_start, window_end,
       count(*) FILTER (WHERE cls = 'on_time') AS on_time,
       count(*) FILTER (WHERE cls = 'late') AS late,
       count(*) FILTER (WHERE cls = 'dropped') AS dropped
FROM k GROUP BY ALL
"""

EXPIRED_CLICKS_SQL = _CLASSIFIED_CLICKS + """
SELECT seq, user_id, url, ts_ms FROM k WHERE cls = 'dropped'
"""

LATE_WINDOW_FIRINGS_SQL = _CLASSIFIED_CLICKS + """,
f AS (
  SELECT url, window_start, window_end, cls,
         row_number() OVER (PARTITION BY url, window_start ORDER BY seq) AS views,
         sum(CASE WHEN cls = 'late' THEN 1 ELSE 0 END)
           OVER (PARTITION BY url, window_start ORDER BY seq ROWS UNBOUNDED PRECEDING) AS late_no
  FROM k WHERE cls <> 'dropped')
SELECT url, window_start, window_end, CAST(late_no AS INTEGER) AS firing, views
FROM f WHERE cls = 'late'
UNION ALL
SELECT url, window_start, window_end, 0 AS firing, count(*) AS views
FROM k WHERE cls = 'on_time' GROUP BY ALL
"""

CLOSED_WINDOW_VIEWS_SQL = """
WITH c AS (
  SELECT url, ts_ms, ts_ms - (ts_ms % 10000 + 10000) % 10000 AS window_start,
         max(ts_ms) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM page_views WHERE url IS NOT NULL),
h AS (SELECT max(ts_ms) AS high FROM page_views WHERE url IS NOT NULL)
SELECT url, window_start, window_start + 10000 AS window_end, count(*) AS views
FROM c, h
WHERE (m IS NULL OR m < window_start + 12000) AND window_start + 12000 <= h.high
GROUP BY url, window_start
"""

EVERY_FIFTH_MEAN_TIME_SQL = """
SELECT seq, user_id, k, CAST(s // k AS BIGINT) AS avg_ts_ms
FROM (SELECT seq, user_id, row_number() OVER w AS k, sum(CAST(ts_ms AS HUGEINT)) OVER w AS s
      FROM page_views
      WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
WHERE k % 5 = 0
"""

URL_COUNT_CHANGELOG_SQL = """
WITH r AS (
  SELECT seq, user_id, url, row_number() OVER w AS rn, count(url) OVER w AS total
  FROM page_views WINDOW w AS (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING))
SELECT seq, 0 AS step, '+I' AS kind, user_id, total FROM r WHERE rn = 1
UNION ALL
SELECT seq, 0 AS step, '-U' AS kind, user_id, total - 1 AS total
FROM r WHERE rn > 1 AND url IS NOT NULL
UNION ALL
SELECT seq, 1 AS step, '+U' AS kind, user_id, total FROM r WHERE rn > 1 AND url IS NOT NULL
"""

READING_NUMBER_PER_SENSOR_SQL = """
SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n FROM sensor_readings
"""

READING_NUMBER_OVERALL_SQL = """
SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM sensor_readings
"""

RUNNING_MAX_WITH_FIRST_TIME_SQL = """
SELECT seq, id, first_value(ts_ms) OVER w AS ts_ms, max(temperature) OVER w AS temperature
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

RUNNING_MAX_WITH_OWN_TIME_SQL = """
SELECT seq, id, ts_ms, max(temperature) OVER w AS temperature
FROM sensor_readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING)
"""

HOTTEST_RECORD_SO_FAR_SQL = """
SELECT seq, id, -b.neg_seq AS max_seq, b.ts AS max_ts_ms, b.t AS max_temperature
FROM (SELECT seq, id,
             max({'t': temperature, 'neg_seq': -seq, 'ts': ts_ms}) OVER
               (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS b
      FROM sensor_readings)
"""

TEMPERATURE_JUMPS_SQL = """
SELECT seq, id, prev AS previous_temp, temperature AS current_temp
FROM (SELECT seq, id, temperature,
             lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev FROM sensor_readings)
WHERE prev IS NOT NULL AND abs(temperature - prev) >= 10
"""

MEAN_OF_LAST_TEN_SQL = """
SELECT seq, id, n, avg_temp
FROM (SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
             avg(temperature) OVER (PARTITION BY id ORDER BY seq
                                    ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temp
      FROM sensor_readings)
WHERE n % 2 = 0
"""

SENSOR_SESSIONS_SQL = """
WITH o AS (
  SELECT id, seq, ts_ms, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms, seq) AS prev
  FROM sensor_readings),
s AS (
  SELECT id, ts_ms,
         sum(CASE WHEN prev IS NULL OR ts_ms - prev > 60000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY id ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING) AS session_no
  FROM o)
SELECT id, min(ts_ms) AS session_start, max(ts_ms) + 60000 AS session_end, count(*) AS count
FROM s GROUP BY id, session_no
"""

READINGS_AND_TIMERS_SQL = """
SELECT 'row' AS kind, seq, id, ts_ms AS at_ms,
       CAST(length(id) + length(regexp_replace(id, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) AS INTEGER)
         AS value
FROM sensor_readings
UNION ALL
SELECT DISTINCT 'timer' AS kind, CAST(NULL AS BIGINT) AS seq, id, ts_ms + 10000 AS at_ms,
       CAST(NULL AS INTEGER) AS value
FROM sensor_readings WHERE ts_ms + 10000 < (SELECT max(ts_ms) FROM sensor_readings)
"""

ROUTED_READINGS_SQL = """
SELECT seq, id, ts_ms, temperature,
       CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route
FROM sensor_readings
"""

LABELED_READINGS_SQL = """
SELECT seq, id, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS label
FROM sensor_readings
"""

ONE_SENSOR_READINGS_SQL = """
SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_1'
"""

RENAMED_READINGS_SQL = """
SELECT seq, id, ts_ms AS ts, temperature FROM sensor_readings
"""

SENSOR_LINES_WITH_PREFIX_SQL = """
SELECT seq, line FROM sensor_lines WHERE starts_with(line, 'sensor_1')
"""

LINE_UTF16_LENGTHS_SQL = """
SELECT seq,
       CAST(length(line) + length(regexp_replace(line, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))
            AS INTEGER) AS length
FROM text_lines
"""

ALL_TEXT_LINES_SQL = """
SELECT seq, line FROM text_lines
"""

ALL_PAGE_VIEWS_SQL = """
SELECT seq, user_id, url, ts_ms FROM page_views
"""

TAGGED_VIEW_QUERIES_SQL = """
SELECT 'all' AS query, seq, user_id, url, ts_ms FROM page_views
UNION ALL
SELECT 'user' AS query, seq, user_id, url, ts_ms FROM page_views WHERE user_id = 'guest'
"""

TEST_TOPIC_VALUES_SQL = """
SELECT DISTINCT kafka_partition, msg_offset, value FROM queue_messages WHERE topic = 'test'
"""

TOKEN_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(CASE WHEN line = '' THEN ['']
                         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(line, ' '), ' ') END) AS word
      FROM text_lines)
GROUP BY word
"""

FOLDED_URL_VIEWS_SQL = """
WITH raw AS (SELECT url AS raw, count(*) AS n,
                    CASE WHEN url LIKE ' %' THEN substr(url, 2) ELSE url END AS bare
             FROM page_views WHERE url IS NOT NULL GROUP BY url),
folded AS (SELECT *, lower(CASE WHEN bare LIKE '%/' THEN left(bare, -1) ELSE bare END) AS url FROM raw)
SELECT url, sum(n)::BIGINT AS views, count(*) AS variants,
       first(raw ORDER BY n DESC, raw) AS top_variant, max(n) AS top_views
FROM folded GROUP BY url
"""

SENSOR_SILENCES_SQL = """
WITH timed AS (SELECT id, ts_ms AS gap_end, lag(ts_ms) OVER (PARTITION BY id ORDER BY ts_ms) AS gap_start
               FROM sensor_readings)
SELECT id, gap_start, gap_end, gap_end - gap_start AS silent_ms FROM timed WHERE gap_end - gap_start > 60000
"""

PRODUCTS_WITH_COMMON_VISITORS_SQL = """
WITH seen AS (SELECT DISTINCT user_id, string_split(substr(url, 11), '&')[1] AS product
              FROM page_views WHERE starts_with(url, './prod?id=')),
sizes AS (SELECT product, count(*) AS visitors FROM seen GROUP BY product),
pairs AS (SELECT a.product, b.product AS other, count(*) AS shared
          FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.product <> b.product GROUP BY ALL),
scored AS (SELECT product, other, shared, shared / (a.visitors + b.visitors - shared) AS similarity
           FROM pairs JOIN sizes a USING (product) JOIN sizes b ON b.product = other)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY similarity DESC, other)::INTEGER AS rank, other, shared, similarity
FROM scored QUALIFY rank <= 5
"""
