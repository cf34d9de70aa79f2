"""Reference SQL (DuckDB dialect) for the exact Gold reports."""

from newsloom.operators.staging_sql import STG_ARTICLES_CTE

AUTHOR_CASE_VARIANTS_SQL = """
SELECT trim(lower(author), ' ') AS author_key, count(DISTINCT author) AS spellings, count(*) AS rows
FROM gold_articles WHERE author IS NOT NULL GROUP BY 1 HAVING count(DISTINCT author) >= 2"""

STAGING_DROP_REPORT_SQL = "WITH " + STG_ARTICLES_CTE + """,
g AS (SELECT source, count(*) AS gold_rows FROM gold_articles GROUP BY source),
s AS (SELECT source, count(*) AS staged_rows FROM stg GROUP BY source)
SELECT g.source, gold_rows, coalesce(staged_rows, 0) AS staged_rows, gold_rows - coalesce(staged_rows, 0) AS dropped_rows
FROM g LEFT JOIN s ON g.source IS NOT DISTINCT FROM s.source"""

STORY_KEYED_CTE = """
keyed AS (
  SELECT source, CASE WHEN url IS NOT NULL AND url <> '' THEN url ELSE trim(title, ' ') END AS story_key,
         id, processed_at
  FROM gold_articles
)"""

RESCRAPE_DEDUP_SQL = "WITH " + STORY_KEYED_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, story_key ORDER BY processed_at ASC NULLS LAST, id ASC) AS rn,
         count(*) OVER (PARTITION BY source, story_key) AS copies
  FROM keyed)
SELECT source, story_key, id, processed_at AS first_processed_at, copies FROM ranked WHERE rn = 1"""

RESCRAPE_DUPLICATE_REPORT_SQL = "WITH " + STORY_KEYED_CTE + """
SELECT source, count(*) AS articles, count(DISTINCT story_key) AS stories,
       count(*) - count(DISTINCT story_key) AS duplicate_rows
FROM keyed GROUP BY source"""

GOLD_SOURCE_FRESHNESS_SQL = """
WITH per_source AS (
  SELECT source, count(*) AS articles, max(processed_at) AS last_processed_at FROM gold_articles GROUP BY source),
newest AS (SELECT max(processed_at) AS t FROM gold_articles)
SELECT r.feed_rank, r.source, coalesce(p.articles, 0) AS articles, p.last_processed_at,
       epoch_us((SELECT t FROM newest) - p.last_processed_at) / 3600000000.0 AS hours_behind
FROM feed_registry r LEFT JOIN per_source p ON p.source = r.source"""

SOURCE_OUTAGES_SQL = """
WITH delivered AS (SELECT DISTINCT source, CAST(processed_at AS DATE) AS day FROM gold_articles WHERE processed_at IS NOT NULL),
span AS (SELECT min(day) AS a, max(day) AS b FROM delivered),
calendar AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
silent AS (
  SELECT r.source, c.day FROM (SELECT DISTINCT source FROM feed_registry) r CROSS JOIN calendar c
  WHERE NOT EXISTS (SELECT 1 FROM delivered d WHERE d.source = r.source AND d.day = c.day)),
grouped AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY source ORDER BY day) AS INT) AS island FROM silent)
SELECT source, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS days,
       max(day) = (SELECT b FROM span) AS ongoing
FROM grouped GROUP BY source, island"""
