"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import math

import duckdb

from tests.conftest import TABLES


def duck(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(spark_df, base, sql):
    cols, expected = duck(base, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = sorted(rows_of(spark_df), key=repr)
    exp = sorted([tuple(_norm(v) for v in r) for r in expected], key=repr)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
