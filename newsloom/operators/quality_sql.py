"""Reference SQL (DuckDB dialect) for the quality checks and the fifteen-check suite."""

from newsloom.operators.staging_sql import STG_ARTICLES_CTE

CHECK_NOT_NULL_SQL = "WITH " + STG_ARTICLES_CTE + " SELECT article_id FROM stg WHERE source IS NULL"

CHECK_UNIQUE_SQL = """
SELECT id AS value, count(*) AS n FROM gold_articles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

CHECK_ACCEPTED_VALUES_SQL = """
SELECT source AS value, count(*) AS n FROM gold_articles
WHERE source IS NOT NULL AND source NOT IN (SELECT source FROM feed_registry WHERE source IS NOT NULL)
GROUP BY source"""

QUALITY_SUITE_SQL = "WITH " + STG_ARTICLES_CTE + """,
m_source AS (SELECT source, count(*) AS article_count FROM stg GROUP BY source),
m_category AS (SELECT category, count(*) AS article_count FROM stg GROUP BY category),
m_daily AS (SELECT CAST(published_at AS DATE) AS published_date, count(*) AS article_count
            FROM stg WHERE published_at IS NOT NULL GROUP BY 1),
m_authors AS (SELECT author, count(*) AS article_count FROM stg WHERE author IS NOT NULL
              GROUP BY author ORDER BY article_count DESC, author LIMIT 20),
r AS (
  SELECT 'stg_articles' AS model, 'article_id' AS column_name, 'not_null' AS check_name,
         (SELECT count(*) FROM stg WHERE article_id IS NULL) AS failures
  UNION ALL SELECT 'stg_articles', 'article_id', 'unique',
         (SELECT count(*) FROM (SELECT article_id FROM stg WHERE article_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_articles', 'title', 'not_null', (SELECT count(*) FROM stg WHERE title IS NULL)
  UNION ALL SELECT 'stg_articles', 'source', 'not_null', (SELECT count(*) FROM stg WHERE source IS NULL)
  UNION ALL SELECT 'stg_articles', 'source', 'accepted_values',
         (SELECT count(DISTINCT source) FROM stg WHERE source IS NOT NULL
            AND source NOT IN (SELECT source FROM feed_registry WHERE source IS NOT NULL))
  UNION ALL SELECT 'stg_articles', 'content', 'not_null', (SELECT count(*) FROM stg WHERE content IS NULL)
  UNION ALL SELECT 'mart_articles_by_source', 'source', 'not_null',
         (SELECT count(*) FROM m_source WHERE source IS NULL)
  UNION ALL SELECT 'mart_articles_by_source', 'source', 'unique',
         (SELECT count(*) FROM (SELECT source FROM m_source WHERE source IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'mart_articles_by_source', 'article_count', 'not_null',
         (SELECT count(*) FROM m_source WHERE article_count IS NULL)
  UNION ALL SELECT 'mart_articles_by_category', 'category', 'not_null',
         (SELECT count(*) FROM m_category WHERE category IS NULL)
  UNION ALL SELECT 'mart_articles_by_category', 'article_count', 'not_null',
         (SELECT count(*) FROM m_category WHERE article_count IS NULL)
  UNION ALL SELECT 'mart_daily_volume', 'published_date', 'not_null',
         (SELECT count(*) FROM m_daily WHERE published_date IS NULL)
  UNION ALL SELECT 'mart_daily_volume', 'article_count', 'not_null',
         (SELECT count(*) FROM m_daily WHERE article_count IS NULL)
  UNION ALL SELECT 'mart_top_authors', 'author', 'not_null', (SELECT count(*) FROM m_authors WHERE author IS NULL)
  UNION ALL SELECT 'mart_top_authors', 'article_count', 'not_null',
         (SELECT count(*) FROM m_authors WHERE article_count IS NULL)
)
SELECT model, column_name, check_name, failures, failures = 0 AS passed FROM r"""
