"""Reference SQL (DuckDB dialect) for the dashboard cards over raw Gold."""

CARD_TOTAL_ARTICLES_SQL = "SELECT count(*) AS total_articles FROM gold_articles"

CARD_BY_CATEGORY_SQL = "SELECT category, count(*) AS article_count FROM gold_articles GROUP BY category"

CARD_BY_SOURCE_SQL = "SELECT source, count(*) AS article_count FROM gold_articles GROUP BY source"

CARD_TOP_AUTHORS_SQL = """
SELECT author, count(*) AS article_count FROM gold_articles GROUP BY author
ORDER BY article_count DESC, author ASC NULLS LAST LIMIT 10"""

CARD_DAILY_VOLUME_SQL = """
SELECT CAST(date AS DATE) AS day, count(*) AS article_count FROM gold_articles GROUP BY 1"""

CARD_LATEST_ARTICLES_SQL = """
SELECT id, title, author, category, source, date, processed_at FROM gold_articles
ORDER BY processed_at DESC NULLS FIRST, id ASC LIMIT 20"""
