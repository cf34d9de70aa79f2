"""Reference SQL (DuckDB dialect) for stories across their re-scrapes."""

ARTICLE_REVISIONS_SQL = """
WITH scrapes AS (
  SELECT source, url, processed_at, trim(title, ' ') AS title, coalesce(trim(content, ' '), '') AS content
  FROM gold_articles WHERE processed_at IS NOT NULL AND url <> ''),
marked AS (
  SELECT *, CASE WHEN title = lag(title) OVER w AND content = lag(content) OVER w THEN 0 ELSE 1 END AS new
  FROM scrapes WINDOW w AS (PARTITION BY source, url ORDER BY processed_at, title, content)),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY source, url ORDER BY processed_at, title, content ROWS UNBOUNDED PRECEDING) AS no
  FROM marked),
revisions AS (
  SELECT source, url, no, min(processed_at) AS first_seen, max(processed_at) AS last_seen, count(*) AS scrapes,
         any_value(title) AS title, any_value(content) AS content
  FROM numbered GROUP BY source, url, no)
SELECT source, url, CAST(no AS INT) AS revision_no, first_seen, last_seen, scrapes, title,
       coalesce(title <> lag(title) OVER r, false) AS title_changed,
       coalesce(content <> lag(content) OVER r, false) AS content_changed
FROM revisions WINDOW r AS (PARTITION BY source, url ORDER BY no)"""


def _newest(column: str, placeholder: str) -> str:
    return (f"(list({column} ORDER BY processed_at DESC NULLS LAST, {column}) "
            f"FILTER (WHERE {column} <> '' AND {column} IS DISTINCT FROM {placeholder}))[1]")


STORY_MASTER_CTE = f"""
tidy AS (
  SELECT source, CASE WHEN url <> '' THEN url ELSE trim(title, ' ') END AS story_key, trim(title, ' ') AS title,
         trim(author, ' ') AS author, trim(category, ' ') AS category, trim(content, ' ') AS content, date, processed_at
  FROM gold_articles),
stories AS (
  SELECT source, story_key, coalesce({_newest('title', "'Sans titre'")}, 'Sans titre') AS title,
         coalesce({_newest('author', 'source')}, source) AS author,
         coalesce({_newest('category', "'General'")}, 'General') AS category,
         coalesce({_newest('content', 'NULL')}, '') AS content,
         coalesce(min(date), min(processed_at)) AS published_at, count(*) AS copies
  FROM tidy GROUP BY source, story_key)"""

STORY_MASTER_SQL = "WITH " + STORY_MASTER_CTE + " SELECT * FROM stories"

TRENDING_TITLE_TERMS_SQL = "WITH " + STORY_MASTER_CTE + r""",
terms AS (
  SELECT CAST(date_trunc('week', published_at) AS DATE) AS week,
         unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))) AS term
  FROM stories WHERE published_at IS NOT NULL AND title <> 'Sans titre'),
counts AS (SELECT week, term, count(*) AS stories FROM terms GROUP BY week, term),
risen AS (
  SELECT c.week, c.term, c.stories, coalesce(p.stories, 0) AS previous, c.stories - coalesce(p.stories, 0) AS rise
  FROM counts c LEFT JOIN counts p ON p.term = c.term AND p.week = c.week - 7),
ranked AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY rise DESC, term) AS rank FROM risen WHERE rise > 0)
SELECT week, rank, term, stories, previous, rise FROM ranked WHERE rank <= 20"""
