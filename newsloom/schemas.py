"""Declared schemas of every table the jobs read or write. Nothing is inferred."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, L, I, TS = StringType(), LongType(), IntegerType(), TimestampNTZType()


def _struct(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


# The eight string keys of a Bronze article object, in their landed order.
ARTICLE_KEYS = ["id", "title", "author", "date", "category", "content", "source", "url"]

ARTICLE_OBJECT = _struct(*[(k, S) for k in ARTICLE_KEYS])

FEED_REGISTRY = _struct(("feed_rank", I), ("source", S), ("rss_url", S))

FEED_FETCHES = _struct(
    ("fetch_id", L), ("source", S), ("rss_url", S), ("fetched_at", TS), ("http_status", I), ("xml", S)
)

ARTICLE_PAGES = _struct(("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I), ("html", S))

BRONZE_BATCHES = _struct(("batch_id", S), ("object_key", S), ("landed_at", TS), ("body", S))

SILVER = _struct(
    ("batch_id", S), ("pos", I), *[(k, S) for k in ARTICLE_KEYS], ("processed_at", S), ("processing_layer", S)
)

STREAM_MESSAGES = _struct(
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("key", BinaryType()), ("value", BinaryType())
)

# One row per consumer run and topic partition: the offsets it read, both included, and when it had stored them.
CONSUMER_RUNS = _struct(
    ("run_id", L), ("partition", I), ("started_at", TS), ("finished_at", TS), ("first_offset", L), ("last_offset", L)
)

# One row per message that a producer run sent; partition and offset are null without an acknowledgement.
PUBLISH_LOG = _struct(
    ("send_id", L), ("run_id", L), ("source", S), ("sent_at", TS), ("attempts", I), ("partition", I), ("offset", L)
)

GOLD_COLUMNS = [
    "id", "title", "author", "category", "content", "source", "url", "date", "processed_at", "processed_by",
]

GOLD = _struct(
    ("id", S), ("title", S), ("author", S), ("category", S), ("content", S), ("source", S), ("url", S),
    ("date", TS), ("processed_at", TS), ("processed_by", S),
)

# One parsed RSS item: the first direct child of each name, as stripped text.
RSS_ITEM = _struct(
    ("title", S), ("link", S), ("pub_date", S), ("description", S), ("category", S), ("creator", S), ("author", S)
)

# Result of parsing one feed document: a status and its items in document order.
FEED_PARSE = StructType([
    StructField("status", S, False),
    StructField("items", ArrayType(RSS_ITEM, False), True),
])

# Result of reading one article page: main-container extract and paragraph fallback.
PAGE_PARSE = _struct(("extract", S), ("fallback", S))

BOOL = BooleanType()

TABLES = {
    "feed_registry": FEED_REGISTRY,
    "feed_fetches": FEED_FETCHES,
    "article_pages": ARTICLE_PAGES,
    "bronze_batches": BRONZE_BATCHES,
    "silver_articles": SILVER,
    "stream_messages": STREAM_MESSAGES,
    "gold_articles": GOLD,
    "consumer_runs": CONSUMER_RUNS,
    "publish_log": PUBLISH_LOG,
}
