"""Reference SQL (DuckDB dialect) for the four marts, over the staging CTE."""

from newsloom.operators.staging_sql import STG_ARTICLES_CTE

_WITH = "WITH " + STG_ARTICLES_CTE + " "

MART_ARTICLES_BY_SOURCE_SQL = _WITH + """
SELECT source, count(*) AS article_count, max(ingested_at) AS last_ingested_at,
       min(published_at) AS first_article_date, max(published_at) AS last_article_date
FROM stg GROUP BY source"""

MART_ARTICLES_BY_CATEGORY_SQL = _WITH + """
SELECT category, count(*) AS article_count, count(DISTINCT source) AS source_count,
       max(ingested_at) AS last_ingested_at
FROM stg GROUP BY category"""

MART_DAILY_VOLUME_SQL = _WITH + """
SELECT CAST(published_at AS DATE) AS published_date, count(*) AS article_count,
       count(DISTINCT source) AS active_sources
FROM stg WHERE published_at IS NOT NULL GROUP BY 1"""

MART_TOP_AUTHORS_SQL = _WITH + """
SELECT author, count(*) AS article_count, count(DISTINCT source) AS sources_written_for,
       max(published_at) AS latest_article_date
FROM stg WHERE author IS NOT NULL GROUP BY author
ORDER BY article_count DESC, author ASC LIMIT 20"""

MATERIALIZE_MODELS_SQL = _WITH + """,
by_source AS (SELECT source FROM stg GROUP BY source),
by_category AS (SELECT category FROM stg GROUP BY category),
daily AS (SELECT CAST(published_at AS DATE) AS d FROM stg WHERE published_at IS NOT NULL GROUP BY 1),
authors AS (SELECT author FROM stg WHERE author IS NOT NULL GROUP BY author)
SELECT 'stg_articles' AS model, count(*) AS row_count FROM stg
UNION ALL SELECT 'mart_articles_by_source', count(*) FROM by_source
UNION ALL SELECT 'mart_articles_by_category', count(*) FROM by_category
UNION ALL SELECT 'mart_daily_volume', count(*) FROM daily
UNION ALL SELECT 'mart_top_authors', least(count(*), 20) FROM authors"""
