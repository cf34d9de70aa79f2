"""Date and JSON texts that only look valid, and settings that belong to the session."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from newsloom.functions.dates import parse_pubdate
from newsloom.functions.json import is_one_value
from newsloom.session import build_session
from newsloom.sources.tables import read_stream_table
from newsloom.schemas import TABLES

RUN = datetime(2025, 3, 10, 6, 0)


def test_dates(spark):
    expected = {
        "Mon, 15 Jan 2024 23:30:00 -0500": "2024-01-15 23:30:00", "15 Jan 2024 11:30 PM": "2024-01-15 23:30:00",
        "January 5, 2024": "2024-01-05 00:00:00", "2024-Feb-03 12:00 am": "2024-02-03 00:00:00",
        "1/15/2024": "2024-01-15 00:00:00", "20240115": "2024-01-15 00:00:00", "2024/01/15 10:00Z": "2024-01-15 10:00:00",
        "2024-01-15T10:00:01.5+02:00": "2024-01-15 10:00:01.5", "15-jan-71": "1971-01-15 00:00:00",
        "15 JAN 24 gmt": "2024-01-15 00:00:00", "may 1 2024": "2024-05-01 00:00:00", "today": "2025-03-10 00:00:00",
        "2024-01-15 junk": None, "2024-01-15T": None, "Published 15 Jan 2024 10:00": None, "2024": None, "": None,
        "2024-13-01": None, "2024-01-01 25:00": None, "13:00": None, "15 Foo 2024": None, "2024-01-01 13:00 pm": None,
    }
    rows = spark.createDataFrame([(k,) for k in expected], "t string")
    got = dict(tuple(r) for r in rows.select("t", parse_pubdate(F.col("t"), RUN).cast("string")).collect())
    assert got == expected


def test_json(spark):
    good = ['{"id":"a"}', ' {"a":"it\'s \\"x\\" \\n"}\n', '[1,{"a":null}]', '"x"', "1", '{"a":1,"a":2}', '{"a":"' + "x\\n" * 20_000 + '"}']
    bad = ['{"id":"a"} garbage', '{"a":1}{"a":2}', "{'a':'b'}", '{"a":"x\ty"}', "", '{"a":', "1,2"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
    assert [r[0] for r in rows.select(is_one_value(F.col("t"))).collect()] == [True] * len(good) + [False] * (len(bad) + 1)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_folders_of_parts(spark, tmp_path, data_dir, parts):
    table = spark.read.schema(TABLES["stream_messages"]).parquet(f"{data_dir}/sf0.001/stream_messages.parquet")
    table.repartition(parts).write.parquet(f"{tmp_path}/in/stream_messages.parquet")
    counts = []
    (
        read_stream_table(spark, f"{tmp_path}/in", "stream_messages").writeStream.trigger(availableNow=True)
        .option("checkpointLocation", f"{tmp_path}/checkpoint")
        .foreachBatch(lambda batch, epoch: counts.append(batch.count())).start().awaitTermination()
    )
    assert counts == [table.count()]


def test_an_existing_session_keeps_its_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "400"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
