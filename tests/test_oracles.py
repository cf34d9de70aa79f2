"""Every query with a fixed result equals its reference SQL, on each scale and on the odd tables."""

import os

import pytest

from newsloom.operators import cards_sql, gold_sql, marts_sql, quality_sql, reports_sql, staging_sql
from newsloom.operators import bronze_sql, delivery_sql, offsets_sql, pages_sql, stories_sql
from newsloom.plans import runs
from newsloom.streaming import decode_sql
from tests.compare import assert_same

CASES = {
    "stg_articles": (runs.stg_articles, staging_sql.STG_ARTICLES_SQL),
    "dedup_latest": (runs.dedup_latest, staging_sql.DEDUP_LATEST_SQL),
    "stg_filter": (runs.stg_filter, staging_sql.STG_FILTER_SQL),
    "stg_normalize": (runs.stg_normalize, staging_sql.STG_NORMALIZE_SQL),
    "stg_published_at": (runs.stg_published_at, staging_sql.STG_PUBLISHED_AT_SQL),
    "mart_articles_by_source": (runs.mart_articles_by_source, marts_sql.MART_ARTICLES_BY_SOURCE_SQL),
    "mart_articles_by_category": (runs.mart_articles_by_category, marts_sql.MART_ARTICLES_BY_CATEGORY_SQL),
    "mart_daily_volume": (runs.mart_daily_volume, marts_sql.MART_DAILY_VOLUME_SQL),
    "mart_top_authors": (runs.mart_top_authors, marts_sql.MART_TOP_AUTHORS_SQL),
    "materialize_models": (runs.materialize_models, marts_sql.MATERIALIZE_MODELS_SQL),
    "card_total_articles": (runs.card_total_articles, cards_sql.CARD_TOTAL_ARTICLES_SQL),
    "card_by_category": (runs.card_by_category, cards_sql.CARD_BY_CATEGORY_SQL),
    "card_by_source": (runs.card_by_source, cards_sql.CARD_BY_SOURCE_SQL),
    "card_top_authors": (runs.card_top_authors, cards_sql.CARD_TOP_AUTHORS_SQL),
    "card_daily_volume": (runs.card_daily_volume, cards_sql.CARD_DAILY_VOLUME_SQL),
    "card_latest_articles": (runs.card_latest_articles, cards_sql.CARD_LATEST_ARTICLES_SQL),
    "check_not_null": (runs.check_not_null, quality_sql.CHECK_NOT_NULL_SQL),
    "check_unique": (runs.check_unique, quality_sql.CHECK_UNIQUE_SQL),
    "check_accepted_values": (runs.check_accepted_values, quality_sql.CHECK_ACCEPTED_VALUES_SQL),
    "quality_suite": (runs.quality_suite, quality_sql.QUALITY_SUITE_SQL),
    "author_case_variants": (runs.author_case_variants, reports_sql.AUTHOR_CASE_VARIANTS_SQL),
    "staging_drop_report": (runs.staging_drop_report, reports_sql.STAGING_DROP_REPORT_SQL),
    "rescrape_dedup": (runs.rescrape_dedup, reports_sql.RESCRAPE_DEDUP_SQL),
    "rescrape_duplicate_report": (runs.rescrape_duplicate_report, reports_sql.RESCRAPE_DUPLICATE_REPORT_SQL),
    "pubdate_parse": (runs.pubdate_parse, gold_sql.PUBDATE_PARSE_SQL),
    "gold_project": (runs.gold_project, gold_sql.GOLD_PROJECT_SQL),
    "gold_constraints": (runs.gold_constraints, gold_sql.GOLD_CONSTRAINTS_SQL),
    "gold_insert_if_absent": (runs.gold_insert_if_absent, gold_sql.GOLD_INSERT_IF_ABSENT_SQL),
    "load_audit": (runs.load_audit, gold_sql.LOAD_AUDIT_SQL),
    "silver_to_gold": (runs.silver_to_gold, gold_sql.SILVER_TO_GOLD_SQL),
    "silver_to_gold_incremental": (runs.silver_to_gold_incremental, gold_sql.SILVER_TO_GOLD_SQL),
    "gold_replay_rebuild": (runs.gold_replay_rebuild, gold_sql.GOLD_REPLAY_REBUILD_SQL),
    "gold_release": (runs.gold_release, gold_sql.GOLD_RELEASE_SQL),
    "json_batch_scan": (runs.json_batch_scan, bronze_sql.JSON_BATCH_SCAN_SQL),
    "unprocessed_batches": (runs.unprocessed_batches, bronze_sql.UNPROCESSED_BATCHES_SQL),
    "stream_decode": (runs.stream_decode, decode_sql.STREAM_DECODE_SQL),
    "stream_bad_messages": (runs.stream_bad_messages, decode_sql.STREAM_BAD_MESSAGES_SQL),
    "stream_source_counts": (runs.stream_source_counts, decode_sql.STREAM_SOURCE_COUNTS_SQL),
    "stream_rescrape_dedup": (runs.stream_rescrape_dedup, decode_sql.STREAM_RESCRAPE_DEDUP_SQL),
    "stream_daily_volume": (runs.stream_daily_volume, decode_sql.STREAM_DAILY_VOLUME_SQL),
    "union_ingest": (runs.union_ingest, decode_sql.UNION_INGEST_SQL),
    "page_latest_per_url": (runs.page_latest_per_url, pages_sql.PAGE_LATEST_PER_URL_SQL),
    "silver_reject_reasons": (runs.silver_reject_reasons, gold_sql.SILVER_REJECT_REASONS_SQL),
    "page_fetch_health": (runs.page_fetch_health, pages_sql.PAGE_FETCH_HEALTH_SQL),
    "gold_source_freshness": (runs.gold_source_freshness, reports_sql.GOLD_SOURCE_FRESHNESS_SQL),
    "stream_partition_health": (runs.stream_partition_health, decode_sql.STREAM_PARTITION_HEALTH_SQL),
    "source_outages": (runs.source_outages, reports_sql.SOURCE_OUTAGES_SQL),
    "article_revisions": (runs.article_revisions, stories_sql.ARTICLE_REVISIONS_SQL),
    "story_master": (runs.story_master, stories_sql.STORY_MASTER_SQL),
    "trending_title_terms": (runs.trending_title_terms, stories_sql.TRENDING_TITLE_TERMS_SQL),
    "stream_lag_by_partition": (runs.stream_lag_by_partition, offsets_sql.STREAM_LAG_BY_PARTITION_SQL),
    "lost_message_recovery": (runs.lost_message_recovery, offsets_sql.LOST_MESSAGE_RECOVERY_SQL),
    "publish_run_audit": (runs.publish_run_audit, offsets_sql.PUBLISH_RUN_AUDIT_SQL),
    "undelivered_articles": (runs.undelivered_articles, delivery_sql.UNDELIVERED_ARTICLES_SQL),
}

SCALES = os.environ.get("TEST_SCALES", "sf0.001,sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    fn, sql = CASES[name]
    base = f"{data_dir}/{scale}"
    assert_same(fn(spark, base), base, sql)
