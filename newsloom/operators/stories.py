"""Stories across their re-scrapes, which draw a new id each time: revisions, one merged record, trending words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.text import space_trim
from newsloom.operators.feeds import DEFAULT_CATEGORY, UNTITLED
from newsloom.operators.reports import story_key

# A word of a title: Unicode letters, combining marks and decimal digits.
TERM = r"[\p{L}\p{M}\p{Nd}]+"
TRENDING = 20


def _runs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Merge neighbouring rows of ``keys`` in ``order`` that have equal title and content digest.

    ``rows`` has ``first``, ``last`` and ``scrapes``, which are merged.
    """
    ordered = Window.partitionBy(*keys).orderBy(*order)
    text = F.struct("title", "digest")
    changed = rows.withColumn("new", (~text.eqNullSafe(F.lag(text).over(ordered))).cast("int"))
    return changed.withColumn("run", F.sum("new").over(ordered)).groupBy(*keys, "run").agg(
        F.first("title").alias("title"), F.first("digest").alias("digest"), F.min("first").alias("first"),
        F.max("last").alias("last"), F.sum("scrapes").alias("scrapes"),
    )


def article_revisions(gold: DataFrame) -> DataFrame:
    """When each article's title or text changed, over all its scrapes.

    Scrapes with equal source and URL are of one article. In the order of
    ``processed_at`` (ties by title, then content), each longest run of equal
    title and content is a revision, so a text that returns is a new one.
    Runs are found within each day first, then joined across days: an article
    scraped very often is spread over its days, and only its runs meet again.
    """
    scrapes = gold.where(F.col("processed_at").isNotNull() & (F.col("url") != "")).select(
        "source", "url", F.to_date("processed_at").alias("day"), "processed_at", space_trim(F.col("title")).alias("title"),
        F.coalesce(space_trim(F.col("content")), F.lit("")).alias("content"),
    )
    rows = scrapes.select(
        "*", F.sha2("content", 256).alias("digest"), F.col("processed_at").alias("first"), F.col("processed_at").alias("last"),
        F.lit(1).cast("long").alias("scrapes"))
    by_day = _runs(rows, ["source", "url", "day"], ["processed_at", "title", "content"])
    revisions = _runs(by_day.withColumnRenamed("run", "part"), ["source", "url"], ["day", "part"])
    before = Window.partitionBy("source", "url").orderBy("run")
    changed = lambda column: F.coalesce(F.lag(column).over(before) != F.col(column), F.lit(False))
    return revisions.select(
        "source", "url", F.col("run").cast("int").alias("revision_no"), F.col("first").alias("first_seen"),
        F.col("last").alias("last_seen"), "scrapes", "title", changed("title").alias("title_changed"),
        changed("digest").alias("content_changed"),
    )


def _newest(value: Column, real: Column) -> Column:
    """The value of the newest row in which it is ``real``; ties go to the smallest value."""
    age = F.expr("-timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01', processed_at)")
    return F.min(F.when(real & (value != ""), F.struct(age.isNull(), age, value.alias("value"))))["value"]


def story_master(gold: DataFrame) -> DataFrame:
    """One record per story, each field from the newest scrape that has a real value for it.

    The placeholders that scraping fills in are not real: the title for an
    untitled item, the default category and the source as author. They are
    used where no scrape has anything better. All fields are aggregates that
    combine before the shuffle, so a story scraped very often stays small.
    """
    title, author, category, content = (space_trim(F.col(c)) for c in ("title", "author", "category", "content"))
    real = F.lit(True)
    merged = gold.groupBy("source", story_key().alias("story_key")).agg(
        _newest(title, title != UNTITLED).alias("title"), _newest(author, ~author.eqNullSafe(F.col("source"))).alias("author"),
        _newest(category, category != DEFAULT_CATEGORY).alias("category"), _newest(content, real).alias("content"),
        F.coalesce(F.min("date"), F.min("processed_at")).alias("published_at"), F.count(F.lit(1)).alias("copies"),
    )
    return merged.select(
        "source", "story_key", F.coalesce("title", F.lit(UNTITLED)).alias("title"), F.coalesce("author", "source").alias("author"),
        F.coalesce("category", F.lit(DEFAULT_CATEGORY)).alias("category"), F.coalesce("content", F.lit("")).alias("content"),
        "published_at", "copies",
    )


def trending_title_terms(stories: DataFrame, kept: int = TRENDING) -> DataFrame:
    """Per week, the words whose use in titles of new stories rose most against the week before.

    ``stories`` are merged records, so that re-scrapes count once; a word counts
    once per title. Each week lists up to ``kept`` words that rose at all, ties
    in the order of their code points.
    """
    titled = stories.where(F.col("published_at").isNotNull() & (F.col("title") != UNTITLED))
    terms = F.array_distinct(F.regexp_extract_all(F.lower("title"), F.lit(TERM), F.lit(0)))
    counts = titled.select(F.to_date(F.date_trunc("week", "published_at")).alias("week"), F.explode(terms).alias("term")).groupBy(
        "week", "term").agg(F.count(F.lit(1)).alias("stories"))
    # A word has one row a week, so its window stays short.
    weeks = Window.partitionBy("term").orderBy("week")
    last_week = F.lag("week").over(weeks) == F.date_sub("week", 7)
    risen = counts.withColumn("previous", F.when(last_week, F.lag("stories").over(weeks)).otherwise(0)).withColumn(
        "rise", F.col("stories") - F.col("previous")).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("rise"), "term"))
    return risen.withColumn("rank", rank).where(F.col("rank") <= kept).select("week", "rank", "term", "stories", "previous", "rise")
