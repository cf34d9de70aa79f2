"""Reference SQL (DuckDB dialect) for articles that never reached Gold."""

from newsloom.operators import gold_sql
from newsloom.operators.bronze_sql import JSON_BATCH_ROWS_CTE
from newsloom.streaming.decode_sql import DECODED_MESSAGES_CTE

UNDELIVERED_ARTICLES_SQL = "WITH " + JSON_BATCH_ROWS_CTE + "," + DECODED_MESSAGES_CTE + f""",
rejected AS (SELECT batch_id, pos FROM ({gold_sql.GOLD_CONSTRAINTS_SQL})),
b AS (SELECT id, bool_or(batch_id NOT IN (SELECT batch_id FROM silver_articles)) AS waits FROM file_rows GROUP BY id),
s AS (
  SELECT id, bool_or(r.pos IS NULL) AS waits
  FROM silver_articles a LEFT JOIN rejected r ON r.batch_id = a.batch_id AND r.pos = a.pos GROUP BY id),
ids AS (SELECT id FROM decoded UNION SELECT id FROM b UNION SELECT id FROM s)
SELECT i.id, CASE WHEN s.id IS NOT NULL THEN 'silver' WHEN b.id IS NOT NULL THEN 'bronze' ELSE 'topic' END AS stopped_at,
       CASE WHEN s.id IS NOT NULL THEN CASE WHEN s.waits THEN 'waiting' ELSE 'rejected' END
            WHEN b.id IS NOT NULL THEN CASE WHEN b.waits THEN 'waiting' ELSE 'lost' END ELSE 'not_landed' END AS reason
FROM ids i LEFT JOIN s ON s.id = i.id LEFT JOIN b ON b.id = i.id
WHERE i.id IS NOT NULL AND i.id NOT IN (SELECT id FROM gold_articles)"""
