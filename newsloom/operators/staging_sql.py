"""Reference SQL (DuckDB dialect) for staging, used by the tests as an independent statement.

Tables are views named as the input tables. ``trim(x, ' ')`` trims spaces
only, matching the staging rule (DuckDB's one-argument trim also strips
other whitespace).
"""

# Latest row per id (NULL processed_at counts as latest), then the usable-content filter.
LATEST_PER_ID_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY processed_at DESC NULLS FIRST) AS rn
    FROM gold_articles)
  WHERE rn = 1
)"""

STG_ARTICLES_CTE = LATEST_PER_ID_CTE + """,
stg AS (
  SELECT id AS article_id, trim(title, ' ') AS title, trim(lower(author), ' ') AS author,
         coalesce(nullif(trim(category, ' '), ''), 'General') AS category, trim(content, ' ') AS content,
         source, url, coalesce(date, processed_at) AS published_at, processed_at AS ingested_at
  FROM latest
  WHERE id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND length(trim(content, ' ')) > 10
)"""

STG_ARTICLES_SQL = "WITH " + STG_ARTICLES_CTE + " SELECT * FROM stg"

DEDUP_LATEST_SQL = "WITH " + LATEST_PER_ID_CTE + " SELECT * FROM latest"

STG_FILTER_SQL = """
SELECT * FROM gold_articles
WHERE id IS NOT NULL AND title IS NOT NULL AND content IS NOT NULL AND length(trim(content, ' ')) > 10"""

STG_NORMALIZE_SQL = """
SELECT id AS article_id, trim(title, ' ') AS title, trim(lower(author), ' ') AS author,
       coalesce(nullif(trim(category, ' '), ''), 'General') AS category, trim(content, ' ') AS content,
       source, url, processed_at AS ingested_at
FROM gold_articles"""

STG_PUBLISHED_AT_SQL = """
SELECT id, processed_at, coalesce(date, processed_at) AS published_at FROM gold_articles"""
