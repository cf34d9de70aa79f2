import os
import tempfile

import pytest

from newsloom.session import build_session

TABLES = [
    "feed_registry", "feed_fetches", "article_pages", "bronze_batches", "silver_articles",
    "stream_messages", "gold_articles", "consumer_runs", "publish_log",
]


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8, app="newsloom-tests")
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newsloom-test-ckpt-"))
    yield s
    s.stop()
