"""Reference SQL (DuckDB dialect) for message decoding and the running stream results."""

from newsloom.operators.bronze_sql import JSON_BATCH_ROWS_CTE
from newsloom.operators.gold_sql import parsed_timestamp

DECODED_MESSAGES_CTE = """
texts AS (
  SELECT partition, "offset", "timestamp", key, value, try(decode(value)) AS txt FROM stream_messages
),
tagged AS (
  SELECT *, CASE
      WHEN value IS NULL THEN 'not_json'
      WHEN txt IS NULL THEN 'not_utf8'
      WHEN NOT json_valid(txt) THEN 'not_json'
      WHEN try(json_type(txt)) <> 'OBJECT' THEN 'not_object'
    END AS reason
  FROM texts
),
decoded AS (
  SELECT partition, "offset", "timestamp", try(decode(key)) AS key_text,
         txt->>'$.id' AS id, txt->>'$.title' AS title, txt->>'$.author' AS author, txt->>'$.date' AS date,
         txt->>'$.category' AS category, txt->>'$.content' AS content, txt->>'$.source' AS source,
         txt->>'$.url' AS url
  FROM tagged WHERE reason IS NULL
)"""

STREAM_DECODE_SQL = "WITH " + DECODED_MESSAGES_CTE + " SELECT * FROM decoded"

STREAM_BAD_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT partition, "offset", "timestamp", reason FROM tagged WHERE reason IS NOT NULL"""

STREAM_SOURCE_COUNTS_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT key_text, count(*) AS messages, count(DISTINCT id) AS articles, max("timestamp") AS last_message_at
FROM decoded GROUP BY key_text"""

STREAM_RESCRAPE_DEDUP_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, url ORDER BY "timestamp", partition, "offset") AS rn,
         count(*) OVER (PARTITION BY source, url) AS copies
  FROM decoded WHERE url IS NOT NULL AND url <> '')
SELECT source, url, id, "timestamp" AS first_seen, copies FROM ranked WHERE rn = 1"""

STREAM_DAILY_VOLUME_SQL = "WITH " + DECODED_MESSAGES_CTE + f""",
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp", partition, "offset") AS rn
    FROM decoded WHERE id IS NOT NULL)
  WHERE rn = 1
),
days AS (SELECT CAST({parsed_timestamp('date')} AS DATE) AS d, source FROM firsts)
SELECT d AS published_date, count(*) AS article_count, count(DISTINCT source) AS active_sources
FROM days WHERE d IS NOT NULL GROUP BY d"""

UNION_INGEST_SQL = "WITH " + JSON_BATCH_ROWS_CTE + "," + DECODED_MESSAGES_CTE + """
SELECT 'file' AS origin, batch_id AS ref, CAST(pos AS BIGINT) AS pos,
       id, title, author, date, category, content, source, url FROM file_rows
UNION ALL
SELECT 'stream', CAST(partition AS VARCHAR), "offset", id, title, author, date, category, content, source, url
FROM decoded"""

STREAM_PARTITION_HEALTH_SQL = "WITH " + DECODED_MESSAGES_CTE + """
SELECT partition, count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS decoded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS malformed, min("offset") AS first_offset,
       max("offset") AS last_offset, max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       max("timestamp") AS last_message_at
FROM tagged GROUP BY partition"""
