"""Runnable jobs over a folder of input tables: one function per job, ``(spark, base, ...)``.

``base`` holds the input tables as ``<base>/<name>.parquet``. Jobs that write
layers keep them in the folder ``root``, where later runs go on from them:
finished batches are skipped, streams resume at their offsets and Gold grows.
Without ``root`` a job gets a fresh folder under the session's checkpoint root
(the shared folder named by ``spark.checkpoint.dir``). Existing Gold under
``base`` is read in place and never modified. ``run_ts`` is the run's logical
time (default: now).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.dates import iso_text
from newsloom.functions.html import html_clean as clean_html
from newsloom.operators import bronze as bz
from newsloom.operators import cards as cd
from newsloom.operators import clusters as cl
from newsloom.operators import delivery as dl
from newsloom.operators import feeds as fd
from newsloom.operators import gold as gd
from newsloom.operators import marts as mt
from newsloom.operators import offsets as of
from newsloom.operators import pages as pg
from newsloom.operators import quality as qa
from newsloom.operators import reports as rp
from newsloom.operators import staging as st
from newsloom.operators import stories as sr
from newsloom.plans import backfill as bf
from newsloom.plans import batch as bt
from newsloom.plans import recovery as rc
from newsloom.operators.rows import spread_for_python
from newsloom.plans.storage import Layers
from newsloom.session import checkpoint_root, default_run_ts, new_work_dir
from newsloom.sources.tables import read_stream_table, read_table, table_path
from newsloom.streaming import decode as dc
from newsloom.streaming import jobs as sj


# The logical time of recoveries and replays of what was kept, unless another is given.
RECOVERY_TS = datetime(2025, 6, 1)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _layers(spark: SparkSession, base: str, name: str, root: str | None = None) -> Layers:
    return Layers(spark, root or new_work_dir(spark, name), [table_path(base, "gold_articles")])


def _all_silver(spark, base, layers):
    return _t(spark, base, "silver_articles").unionByName(layers.silver())


def _gold(spark, base):
    return _t(spark, base, "gold_articles")


def _stg(spark, base):
    return st.stg_articles(_gold(spark, base))


# -- Staging, marts, cards, checks, reports (read Gold) --------------------------

def dedup_latest(spark, base):
    return st.dedup_latest(_gold(spark, base))


def stg_filter(spark, base):
    return st.stg_filter(_gold(spark, base))


def stg_normalize(spark, base):
    return st.stg_normalize(_gold(spark, base))


def stg_published_at(spark, base):
    return st.stg_published_at(_gold(spark, base))


def stg_articles(spark, base):
    return _stg(spark, base)


def mart_articles_by_source(spark, base):
    return mt.mart_articles_by_source(_stg(spark, base))


def mart_articles_by_category(spark, base):
    return mt.mart_articles_by_category(_stg(spark, base))


def mart_articles_by_category_approx(spark, base):
    return mt.mart_articles_by_category_approx(_stg(spark, base))


def mart_daily_volume(spark, base):
    return mt.mart_daily_volume(_stg(spark, base))


def mart_daily_volume_approx(spark, base):
    return mt.mart_daily_volume_approx(_stg(spark, base))


def mart_top_authors(spark, base):
    return mt.mart_top_authors(_stg(spark, base))


def card_total_articles(spark, base):
    return cd.card_total_articles(_gold(spark, base))


def card_by_category(spark, base):
    return cd.card_by_category(_gold(spark, base))


def card_by_source(spark, base):
    return cd.card_by_source(_gold(spark, base))


def card_top_authors(spark, base):
    return cd.card_top_authors(_gold(spark, base))


def card_daily_volume(spark, base):
    return cd.card_daily_volume(_gold(spark, base))


def card_latest_articles(spark, base):
    return cd.card_latest_articles(_gold(spark, base))


def check_not_null(spark, base, column: str = "source"):
    """Staging rows whose ``column`` is NULL (default: source, the check real data fails)."""
    return qa.check_not_null(_stg(spark, base), column, "article_id")


def check_unique(spark, base, column: str = "id"):
    """Values of a Gold column stored more than once (default: id; Gold has no enforced key)."""
    return qa.check_unique(_gold(spark, base), column)


def check_accepted_values(spark, base, column: str = "source"):
    """Gold values of ``column`` outside the registered feed names."""
    return qa.check_accepted_values(_gold(spark, base), column, _t(spark, base, "feed_registry").select("source"))


def author_case_variants(spark, base):
    return rp.author_case_variants(_gold(spark, base))


def staging_drop_report(spark, base):
    gold = _gold(spark, base)
    return rp.staging_drop_report(gold, st.stg_articles(gold))


def rescrape_dedup(spark, base):
    return rp.rescrape_dedup(_gold(spark, base))


def rescrape_duplicate_report(spark, base):
    return rp.rescrape_duplicate_report(_gold(spark, base))


def ingestion_lag_by_source(spark, base):
    return rp.ingestion_lag_by_source(_gold(spark, base))


def source_story_reach_approx(spark, base):
    return rp.source_story_reach_approx(_gold(spark, base))


def gold_source_freshness(spark, base):
    """Per registered feed, Gold rows and how far its newest article lags the newest overall."""
    return rp.gold_source_freshness(_gold(spark, base), _t(spark, base, "feed_registry"))


def story_clusters(spark, base):
    return cl.story_clusters(_gold(spark, base))


def source_outages(spark, base):
    """Per registered feed, the stretches of days without any article in Gold."""
    return rp.source_outages(_gold(spark, base), _t(spark, base, "feed_registry"))


def article_revisions(spark, base):
    """When the title or text of each article changed, over all its scrapes."""
    return sr.article_revisions(_gold(spark, base))


def story_master(spark, base, root: str | None = None):
    """One merged record per story, published as a table that replaces its earlier version."""
    layers = _layers(spark, base, "stories", root)
    layers.overwrite("models/story_master", sr.story_master(layers.gold()))
    return layers.table("models/story_master")


def trending_title_terms(spark, base):
    """Per week, the words that rose most in the titles of new stories."""
    return sr.trending_title_terms(sr.story_master(_gold(spark, base)))


def materialize_models(spark, base, root: str | None = None):
    layers = _layers(spark, base, "models", root)
    return bt.model_row_counts(bt.materialize_models(layers.gold(), layers))


def quality_suite(spark, base, root: str | None = None, fail_on_check: bool = False):
    """Publish the models of Gold and report their checks; a failing check can fail the run, after publishing."""
    layers = _layers(spark, base, "quality", root)
    published = bt.materialize_models(layers.gold(), layers)
    return bt.run_quality(published, _t(spark, base, "feed_registry"), layers, fail_on_check)


# -- Silver to Gold ---------------------------------------------------------------

def pubdate_parse(spark, base, run_ts: datetime | None = None):
    return gd.pubdate_parse(_t(spark, base, "silver_articles"), default_run_ts(run_ts))


def gold_project(spark, base, run_ts: datetime | None = None):
    return gd.gold_project(_t(spark, base, "silver_articles"), default_run_ts(run_ts))


def gold_constraints(spark, base, run_ts: datetime | None = None):
    return gd.gold_constraints(_t(spark, base, "silver_articles"), default_run_ts(run_ts))


def gold_insert_if_absent(spark, base, run_ts: datetime | None = None):
    validated = gd.validate(_t(spark, base, "silver_articles"), default_run_ts(run_ts))
    return gd.gold_insert_if_absent(validated, _gold(spark, base))


def load_audit(spark, base, run_ts: datetime | None = None):
    ts = default_run_ts(run_ts)
    validated = gd.validate(_t(spark, base, "silver_articles"), ts)
    return gd.load_audit(validated, gd.gold_insert_if_absent(validated, _gold(spark, base)))


def silver_reject_reasons(spark, base, run_ts: datetime | None = None):
    """Per constraint, the Silver rows and batches a Gold load would reject."""
    return gd.silver_reject_reasons(gd.validate(_t(spark, base, "silver_articles"), default_run_ts(run_ts)))


def silver_to_gold(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers = _layers(spark, base, "silver-to-gold", root)
    return bt.silver_to_gold(_all_silver(spark, base, layers), layers, default_run_ts(run_ts))


def gold_replay_rebuild(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers = _layers(spark, base, "gold-replay", root)
    return bt.gold_replay_rebuild(_all_silver(spark, base, layers), layers, default_run_ts(run_ts))


def silver_to_gold_incremental(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers = _layers(spark, base, "silver-to-gold-incremental", root)
    return bt.silver_to_gold_incremental(_all_silver(spark, base, layers), layers, default_run_ts(run_ts))


def gold_release(spark, base, run_ts: datetime = RECOVERY_TS, root: str | None = None):
    """Put a Gold rebuilt from Silver live at once; per article, what the switch added, removed or changed."""
    layers = _layers(spark, base, "gold-release", root)
    return rc.gold_release(_all_silver(spark, base, layers), layers, run_ts)


def content_backfill(spark, base, root: str | None = None):
    """Gold, with texts from pages and feeds for articles that staging drops for lack of one."""
    layers = _layers(spark, base, "content-backfill", root)
    return rc.content_backfill(_t(spark, base, "article_pages"), _t(spark, base, "feed_fetches"), layers)


def warehouse_rebuild(spark, base, run_ts: datetime = RECOVERY_TS, root: str | None = None):
    """Gold rebuilt from the topic, the landed files and Silver, with the batch that each article came from."""
    layers = _layers(spark, base, "warehouse", root)
    return rc.warehouse_rebuild(
        _messages(spark, base), _t(spark, base, "bronze_batches"), _t(spark, base, "silver_articles"), layers, run_ts)


# -- Bronze and Silver --------------------------------------------------------------

def json_batch_scan(spark, base):
    return bz.json_batch_scan(_t(spark, base, "bronze_batches"))


def unprocessed_batches(spark, base):
    return bz.unprocessed_batches(_t(spark, base, "bronze_batches"), _t(spark, base, "silver_articles"))


def silver_stamp(spark, base, run_ts: datetime | None = None):
    rows = bz.json_batch_scan(_t(spark, base, "bronze_batches"))
    return bz.silver_stamp(rows, default_run_ts(run_ts)).select("batch_id", "pos", "processed_at", "processing_layer")


def html_clean(spark, base):
    pages = spread_for_python(_t(spark, base, "article_pages").select("page_id", "html"), "page_id")
    return pages.select("page_id", clean_html(F.col("html")).alias("clean_text"))


def _bronze_to_silver_run(spark, base, run_ts, root):
    layers = _layers(spark, base, "bronze-to-silver", root)
    bronze = bt.BronzeInput.from_files(_t(spark, base, "bronze_batches")).union(bt.BronzeInput.from_layers(layers))
    done = _t(spark, base, "silver_articles").select("batch_id").unionByName(layers.silver().select("batch_id"))
    return layers, bt.bronze_to_silver(bronze, done, layers, default_run_ts(run_ts))


def bronze_to_silver(spark, base, run_ts: datetime | None = None, root: str | None = None):
    return _bronze_to_silver_run(spark, base, run_ts, root)[1]


def bronze_archive(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers, _ = _bronze_to_silver_run(spark, base, run_ts, root)
    return layers.table("bronze_ledger")


def undelivered_articles(spark, base, run_ts: datetime | None = None):
    """Every article that entered the topic, Bronze or Silver but never reached Gold, with where it stopped and why."""
    return dl.undelivered_articles(
        dc.stream_decode(_t(spark, base, "stream_messages")), bz.json_batch_scan(_t(spark, base, "bronze_batches")),
        _t(spark, base, "silver_articles"), _gold(spark, base), default_run_ts(run_ts))


def union_ingest(spark, base):
    return bz.union_ingest(
        bz.json_batch_scan(_t(spark, base, "bronze_batches")), dc.stream_decode(_t(spark, base, "stream_messages"))
    )


# -- Feeds and pages ----------------------------------------------------------------

def _parsed(spark, base):
    return fd.parse_fetches(_t(spark, base, "feed_fetches"))


def feed_item_scan(spark, base):
    return fd.feed_items(_parsed(spark, base)).select("fetch_id", "item_pos", "source", "fetched_at")


def item_fields(spark, base):
    return fd.feed_items(_parsed(spark, base)).select("fetch_id", "item_pos", *fd.ITEM_COLUMNS)


def author_fallback(spark, base):
    return fd.feed_items(_parsed(spark, base)).select("fetch_id", "item_pos", fd.author_fallback().alias("author"))


def article_defaults(spark, base, run_ts: datetime | None = None):
    return fd.article_defaults(fd.feed_items(_parsed(spark, base)), default_run_ts(run_ts))


def article_id(spark, base):
    return fd.feed_items(_parsed(spark, base)).select("fetch_id", "item_pos", fd.article_id().alias("id"))


def feed_head(spark, base, limit: int = fd.FEED_HEAD):
    return fd.feed_items(_parsed(spark, base), limit).select("fetch_id", "item_pos", "source")


def run_budget(spark, base, budget: int = fd.RUN_BUDGET, per_feed: int = fd.PER_FEED):
    return fd.run_budget(_parsed(spark, base), _t(spark, base, "feed_registry"), budget, per_feed)


def feed_fetch_failures(spark, base):
    return fd.feed_fetch_failures(_parsed(spark, base))


def page_latest_per_url(spark, base):
    return pg.page_latest_per_url(_t(spark, base, "article_pages"))


def page_fetch_health(spark, base):
    """Per URL host, fetch outcomes and refetches of article pages."""
    return pg.page_fetch_health(_t(spark, base, "article_pages"))


def main_content_extract(spark, base):
    return pg.main_content_extract(_t(spark, base, "article_pages"))


def paragraph_fallback(spark, base):
    return pg.paragraph_fallback(_t(spark, base, "article_pages"))


def page_text(spark, base):
    return pg.page_text(_t(spark, base, "article_pages"))


def page_enrich(spark, base):
    checkpoint_root(spark)
    items = fd.feed_items(_parsed(spark, base)).checkpoint()
    pages = pg.pages_for_items(_t(spark, base, "article_pages"), items)
    return pg.page_enrich(items, pg.page_text(pages)).select(
        "fetch_id", "item_pos", "content", "from_page"
    )


def feeds_to_bronze(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers = _layers(spark, base, "feeds-to-bronze", root)
    return bt.feeds_to_bronze(
        _t(spark, base, "feed_fetches"), _t(spark, base, "article_pages"), layers, default_run_ts(run_ts)
    )


def feed_backfill(spark, base, root: str | None = None):
    """Replay the kept feed documents as one daily batch per day; per day, what it brought into Bronze and Gold."""
    layers = Layers(spark, root or new_work_dir(spark, "backfill"))
    return bf.feed_backfill(_t(spark, base, "feed_fetches"), _t(spark, base, "article_pages"), layers)


def daily_batch_run(spark, base, run_ts: datetime | None = None, root: str | None = None,
                    fail_on_check: bool = False):
    layers = _layers(spark, base, "daily-batch", root)
    return bt.daily_batch_run(
        _t(spark, base, "feed_fetches"), _t(spark, base, "article_pages"), _t(spark, base, "bronze_batches"),
        _t(spark, base, "silver_articles"), _t(spark, base, "feed_registry"), layers, default_run_ts(run_ts),
        fail_on_check,
    )


def strict_daily_run(spark, base, run_ts: datetime = RECOVERY_TS, root: str | None = None):
    """The daily batch with failing checks as a failure; per stage, how it ended and what it wrote."""
    layers = _layers(spark, base, "strict-daily", root)
    names = ("feed_fetches", "article_pages", "bronze_batches", "silver_articles", "feed_registry")
    return bt.run_stages(bt.daily_stages(*[_t(spark, base, name) for name in names], layers, run_ts), layers)


# -- Streaming ------------------------------------------------------------------------

def _messages(spark, base):
    return read_stream_table(spark, base, "stream_messages")


def stream_partition_health(spark, base):
    """Per topic partition, decodable and malformed messages and the offset span and gaps."""
    return dc.partition_health(_t(spark, base, "stream_messages"))


def stream_lag_by_partition(spark, base):
    """Per consumer run and topic partition, messages read and how long they had waited."""
    return of.lag_by_run(_t(spark, base, "stream_messages"), _t(spark, base, "consumer_runs"))


def publish_run_audit(spark, base, budget: int = fd.RUN_BUDGET, per_feed: int = fd.PER_FEED):
    """Per producer run, what it sent, what the topic holds of it, and broken limits."""
    return of.publish_run_audit(_t(spark, base, "publish_log"), _t(spark, base, "stream_messages"), budget, per_feed)


def lost_message_recovery(spark, base, run_ts: datetime = RECOVERY_TS, root: str | None = None):
    """Land the messages that crashed consumer runs had taken but never stored."""
    layers = _layers(spark, base, "recovery", root)
    return sj.recover_lost_messages(
        _t(spark, base, "stream_messages"), _t(spark, base, "consumer_runs"), layers, run_ts)


def stream_decode(spark, base, root: str | None = None):
    return sj.decode_to_table(_messages(spark, base), _layers(spark, base, "stream-decode", root))


def stream_bad_messages(spark, base, root: str | None = None):
    return sj.bad_messages_to_table(_messages(spark, base), _layers(spark, base, "stream-bad", root))


def stream_drain_to_bronze(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers = _layers(spark, base, "stream-drain", root)
    return sj.drain_to_bronze(_messages(spark, base), layers, default_run_ts(run_ts))


def stream_source_counts(spark, base, root: str | None = None):
    return sj.stream_source_counts(_messages(spark, base), _layers(spark, base, "stream-counts", root))


def stream_daily_volume(spark, base, run_ts: datetime | None = None, root: str | None = None):
    layers = _layers(spark, base, "stream-daily", root)
    return sj.stream_daily_volume(_messages(spark, base), layers, default_run_ts(run_ts))


def stream_rescrape_dedup(spark, base, root: str | None = None):
    return sj.stream_rescrape_dedup(_messages(spark, base), _layers(spark, base, "stream-dedup", root))


def streaming_hourly_run(spark, base, root: str | None = None):
    return sj.streaming_hourly_run(_messages(spark, base), _layers(spark, base, "stream-hourly", root))


def stream_publish(spark, base, run_ts: datetime | None = None, budget: int = fd.RUN_BUDGET,
                   per_feed: int = fd.PER_FEED, root: str | None = None):
    """Encode one run's articles as topic messages and publish them to a topic folder.

    The messages land in a topic folder so the streaming jobs can consume
    them; ``newsloom.sources.topic.publish_to_kafka`` sends the same
    DataFrame to a broker.
    """
    ts = default_run_ts(run_ts)
    checkpoint_root(spark)
    key = ["fetch_id", "item_pos"]
    chosen = fd.run_budget(_parsed(spark, base), _t(spark, base, "feed_registry"), budget, per_feed).select(*key).checkpoint()
    # At most ``budget`` rows; only the documents that hold them are parsed with their texts.
    chosen = F.broadcast(chosen)
    fetches = _t(spark, base, "feed_fetches").join(chosen, "fetch_id", "left_semi")
    items = fd.feed_items(fd.parse_fetches(fetches)).join(chosen, key, "left_semi").checkpoint()
    articles = bt.build_articles(items, _t(spark, base, "article_pages"), ts)
    layers = _layers(spark, base, "stream-publish", root)
    layers.overwrite("topic", dc.encode_messages(articles).withColumn("published_at", F.lit(iso_text(ts))))
    return layers.table("topic").select("fetch_id", "item_pos", "key", "value")
