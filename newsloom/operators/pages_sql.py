"""Reference SQL (DuckDB dialect) for page-table reports."""

PAGE_LATEST_PER_URL_SQL = """
SELECT url, page_id, fetched_at FROM (
  SELECT url, page_id, fetched_at,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM article_pages WHERE http_status = 200 AND html IS NOT NULL)
WHERE rn = 1"""

PAGE_FETCH_HEALTH_SQL = r"""
WITH per_url AS (
  SELECT regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)', 1) AS host, url, count(*) AS n,
         count(*) FILTER (WHERE http_status = 200 AND html IS NOT NULL) AS ok
  FROM article_pages GROUP BY 1, 2)
SELECT host, sum(n)::BIGINT AS fetches, sum(ok)::BIGINT AS usable, (sum(n) - sum(ok))::BIGINT AS failed,
       count(*) AS urls, count(*) FILTER (WHERE n > 1) AS refetched_urls
FROM per_url GROUP BY host"""
