"""Reference SQL (DuckDB dialect) for what consumer and producer runs did with the topic."""

from newsloom.streaming.decode_sql import DECODED_MESSAGES_CTE

STREAM_LAG_BY_PARTITION_SQL = """
SELECT r.run_id, r.partition, count(m."offset") AS messages,
       avg(epoch_us(r.finished_at) - epoch_us(m."timestamp")) / 1000000 AS avg_delay_s,
       max(epoch_us(r.finished_at) - epoch_us(m."timestamp")) / 1000000 AS max_delay_s
FROM consumer_runs r LEFT JOIN stream_messages m
  ON m.partition = r.partition AND m."offset" BETWEEN r.first_offset AND r.last_offset
GROUP BY r.run_id, r.partition"""

LOST_MESSAGE_RECOVERY_SQL = "WITH " + DECODED_MESSAGES_CTE + """,
lost AS (
  SELECT m.partition, m."offset", min(r.run_id) AS lost_by
  FROM stream_messages m JOIN consumer_runs r
    ON m.partition = r.partition AND m."offset" BETWEEN r.first_offset AND r.last_offset
  GROUP BY m.partition, m."offset" HAVING count(r.finished_at) = 0)
SELECT partition, "offset", lost_by, 'streaming_20250601_000000' AS batch_id,
       id, title, author, date, category, content, source, url
FROM lost JOIN decoded USING (partition, "offset")"""

PUBLISH_RUN_AUDIT_SQL = """
WITH held AS (SELECT DISTINCT partition, "offset", 1 AS held FROM stream_messages),
sent AS (
  SELECT run_id, source, p.partition IS NOT NULL AND p."offset" IS NOT NULL AS acknowledged, held
  FROM publish_log p LEFT JOIN held h ON p.partition = h.partition AND p."offset" = h."offset"),
feeds AS (SELECT run_id, source FROM sent WHERE acknowledged GROUP BY run_id, source HAVING count(*) > 10)
SELECT run_id, count(*) AS sends, count(*) FILTER (WHERE acknowledged) AS acknowledged,
       count(*) FILTER (WHERE acknowledged AND held IS NULL) AS missing,
       count(*) FILTER (WHERE acknowledged) > 20 AS over_budget,
       (SELECT count(*) FROM feeds f WHERE f.run_id = sent.run_id) AS feeds_over_limit
FROM sent GROUP BY run_id"""
