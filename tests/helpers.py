"""Comparison of Spark results with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips", "taxi_zones", "ride_messages",
          "zone_points", "airports")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if v == 0.0:
            v = 0.0
        return (2, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (3, str(v.normalize()) if v == v else "nan")
    if isinstance(v, int):
        return (4, str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (5, v.isoformat())
    if isinstance(v, dt.date):
        return (6, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (7, bytes(v).hex())
    return (8, str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_df, con, sql: str, ordered: bool = False):
    """Assert the Spark frame and the SQL result hold the same rows and column names."""
    got = spark_df.collect()
    res = con.sql(sql)
    want = res.fetchall()
    assert list(spark_df.columns) == list(res.columns), (spark_df.columns, res.columns)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
        return
    g, w = normalize(got), normalize(want)
    if g != w:
        extra = [r for r in g if r not in w][:5]
        missing = [r for r in w if r not in g][:5]
        raise AssertionError(
            f"rows differ: spark {len(g)} vs sql {len(w)}\nonly spark: {extra}\nonly sql: {missing}"
        )
