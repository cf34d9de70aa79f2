"""Reference SQL (DuckDB dialect) for landed-file scans and pending batches."""

JSON_BATCH_ROWS_CTE = """
arrays AS (
  SELECT batch_id, CAST(body AS JSON) AS j FROM bronze_batches
  WHERE json_valid(body) AND json_type(body) = 'ARRAY'
),
elements AS (
  SELECT batch_id, pos, json_extract(j, '$[' || pos || ']') AS el
  FROM (SELECT batch_id, j, unnest(range(CAST(json_array_length(j) AS BIGINT))) AS pos FROM arrays)
),
file_rows AS (
  SELECT batch_id, CAST(pos AS INTEGER) AS pos,
         el->>'$.id' AS id, el->>'$.title' AS title, el->>'$.author' AS author, el->>'$.date' AS date,
         el->>'$.category' AS category, el->>'$.content' AS content, el->>'$.source' AS source,
         el->>'$.url' AS url
  FROM elements WHERE json_type(el) = 'OBJECT'
)"""

JSON_BATCH_SCAN_SQL = "WITH " + JSON_BATCH_ROWS_CTE + " SELECT * FROM file_rows"

UNPROCESSED_BATCHES_SQL = """
SELECT batch_id, landed_at FROM bronze_batches
WHERE batch_id NOT IN (SELECT batch_id FROM silver_articles)"""
