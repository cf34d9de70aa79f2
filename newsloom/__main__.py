"""Run one job from the command line.

    python -m newsloom JOB BASE [--root PATH] [--run-ts 2025-03-10T06:00:00] [--fail-on-check]
                       [--out PATH] [--show N] [--explain]

JOB is a function of ``newsloom.plans.runs`` (``daily_batch_run``,
``mart_articles_by_source``, ...); BASE holds the input tables as
``<BASE>/<name>.parquet``. ``--root`` names the folder that keeps the layers,
ledgers and stream offsets between runs. With ``--fail-on-check`` a failing
data-quality check ends the command with an error, and so does a failed
stage of ``strict_daily_run``. The result is written as Parquet to ``--out`` or
its first rows are printed; ``--explain`` prints the result's formatted
physical plan instead (jobs that write layers still perform their writes).
"""

from __future__ import annotations

import argparse
import inspect
from datetime import datetime

from newsloom.plans import runs
from newsloom.session import build_session


def _jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == runs.__name__
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    p = argparse.ArgumentParser(prog="python -m newsloom", description="Run one newsloom job.")
    p.add_argument("job", choices=sorted(jobs))
    p.add_argument("base", help="folder holding <table>.parquet for each input table")
    p.add_argument("--root", help="folder of the layers that runs share (default: a new one for this run)")
    p.add_argument("--fail-on-check", action="store_true", help="fail when a data-quality check fails")
    p.add_argument("--run-ts", help="logical run time, ISO format (default: now)")
    p.add_argument("--out", help="write the result here as Parquet instead of printing it")
    p.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    p.add_argument("--explain", action="store_true", help="print the formatted physical plan instead")
    p.add_argument("--master", help="Spark master (default: the submitted one)")
    p.add_argument("--shuffle-partitions", type=int, help="default: the cluster's setting")
    args = p.parse_args(argv)

    fn = jobs[args.job]
    options = {
        "root": args.root,
        "run_ts": args.run_ts and datetime.fromisoformat(args.run_ts),
        "fail_on_check": args.fail_on_check,
    }
    given = {name: value for name, value in options.items() if value}
    for name in given.keys() - inspect.signature(fn).parameters.keys():
        p.error(f"{args.job} has no option --{name.replace('_', '-')}")
    spark = build_session(args.master, args.shuffle_partitions)
    result = fn(spark, args.base, **given)
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    # Jobs that report on their stages leave it to the caller to fail.
    if "status" in result.columns and result.where("status = 'failed'").count():
        raise SystemExit(f"{args.job}: a stage failed")


if __name__ == "__main__":
    main()
