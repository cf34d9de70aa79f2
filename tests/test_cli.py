"""The command line runs a job against a folder of tables and writes its result."""

import tempfile

from newsloom.__main__ import _jobs, main
from newsloom.plans import runs


def test_cli_writes_the_job_result(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    out = f"{tempfile.mkdtemp(prefix='cli-')}/result"
    main(["card_by_source", base, "--out", out, "--master", "local[2]"])
    written = sorted((tuple(r) for r in spark.read.parquet(out).collect()), key=repr)
    assert written == sorted((tuple(r) for r in runs.card_by_source(spark, base).collect()), key=repr)


def test_cli_lists_every_job():
    jobs = _jobs()
    assert {"daily_batch_run", "streaming_hourly_run", "stg_articles", "story_clusters"} <= set(jobs)
    assert not any(name.startswith("_") for name in jobs)
