"""Order-dependent operators that stay parallel when one key holds many rows.

A window partitioned only by a key sends all of that key's rows to one task. These
operators split each key into chunks (of offsets or of time), work inside each chunk with
a window, and carry what crosses chunk borders through a small per-chunk summary.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _join_on(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL matches NULL (NULL keys form their own group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def running_count(df: DataFrame, keys: list[str], order_col: str, chunk_size: int = 1 << 16,
                  name: str = "count") -> DataFrame:
    """Per key, the number of rows up to and including each row in ``order_col`` order.

    ``order_col`` is an integer unique within a key, such as a topic offset. Rows are
    numbered inside chunks of ``chunk_size`` consecutive values; each chunk then adds the
    row count of the key's earlier chunks, taken from a per-chunk summary.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / chunk_size))
    local = chunked.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order_col))
    )
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried = per_chunk.select(
        *keys, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carried")
    )
    return (
        _join_on(local, carried, [*keys, "_chunk"])
        .withColumn(name, (F.col("_carried") + F.col("_local")).cast("bigint"))
        .drop("_chunk", "_local", "_carried")
    )


def running_max(df: DataFrame, keys: list[str], order_col: str, value: str, name: str,
                chunk_size: int = 1 << 16) -> DataFrame:
    """Per key, the greatest ``value`` up to and including each row in ``order_col`` order.

    Chunked like ``running_count``; a key without rows before a chunk carries nothing into it.
    """
    chunked = df.withColumn("_chunk", F.floor(F.col(order_col) / chunk_size))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunked.groupBy(*keys, "_chunk").agg(F.max(value).alias("_top")).select(
        *keys, "_chunk", F.max("_top").over(before).alias("_carried")
    )
    local = chunked.withColumn("_local", F.max(value).over(inside))
    return (
        _join_on(local, carried, [*keys, "_chunk"])
        .withColumn(name, F.greatest("_carried", "_local"))
        .drop("_chunk", "_local", "_carried")
    )


def sessionize(df: DataFrame, keys: list[str], time_col: str, gap_seconds: int,
               chunk_seconds: int = 3600, name: str = "session_start") -> DataFrame:
    """Add the start time of each row's activity session.

    Per key, rows sorted by time form sessions: a row joins the current session when it
    is at most ``gap_seconds`` after the previous row, else it starts a new one. Time is
    cut into chunks of ``chunk_seconds``; the previous row of a chunk's first row, and the
    session still open at a chunk's start, come from per-chunk summaries.
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(time_col))
    base = df.withColumn("_t", t).withColumn("_chunk", F.floor(F.col("_t") / (chunk_seconds * 1_000_000)))
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy("_t")
    by_chunk = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)

    bounds = base.groupBy(*keys, "_chunk").agg(F.max("_t").alias("_last"))
    prev_last = bounds.select(*keys, "_chunk", F.lag("_last").over(by_chunk).alias("_prev_chunk_last"))

    flagged = (
        _join_on(base.withColumn("_prev", F.lag("_t").over(in_chunk)), prev_last, [*keys, "_chunk"])
        .withColumn("_prev", F.coalesce("_prev", "_prev_chunk_last"))
        .withColumn(
            "_start_t",
            F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_us), F.col("_t")),
        )
        .drop("_prev", "_prev_chunk_last")
    )
    starts = flagged.groupBy(*keys, "_chunk").agg(F.max("_start_t").alias("_chunk_start"))
    open_session = starts.select(
        *keys, "_chunk", F.max("_chunk_start").over(earlier).alias("_open")
    )
    upto_row = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        _join_on(flagged.withColumn("_local_start", F.max("_start_t").over(upto_row)), open_session, [*keys, "_chunk"])
        .withColumn(name, F.timestamp_micros(F.coalesce("_local_start", "_open")))
        .drop("_t", "_chunk", "_start_t", "_local_start", "_open")
    )


def keep_spaced(df: DataFrame, group_cols: list[str], order_cols: list[str],
                time_col: str, min_gap_seconds: int) -> DataFrame:
    """Per group, keep the first row and then each row more than ``min_gap_seconds``
    after the last kept one (rows in ``order_cols`` order).

    A row more than the gap after the previous row of its group is always kept, so the
    group splits into independent clusters (sessions with that gap, found by
    ``sessionize``) and a busy group spreads over many tasks. Inside a cluster, which row
    is kept depends on the previous kept row, a chain no window expresses: clusters are
    hash-partitioned, sorted inside each partition and scanned by a pandas function that
    carries one cluster's state at a time, so memory stays at one Arrow batch.
    """
    gap = pd.Timedelta(seconds=min_gap_seconds)
    clustered = sessionize(df, group_cols, time_col, min_gap_seconds, name="_cluster")
    keys = [*group_cols, "_cluster"]
    schema = clustered.schema

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        last_kept = None
        for pdf in batches:
            keep = []
            for group, ts in zip(zip(*[pdf[c] for c in keys]), pdf[time_col]):
                if group != current:
                    current, last_kept = group, ts
                    keep.append(True)
                elif ts - last_kept > gap:
                    last_kept = ts
                    keep.append(True)
                else:
                    keep.append(False)
            yield pdf[keep]

    return (
        clustered.repartition(*keys)
        .sortWithinPartitions(*keys, *order_cols)
        .mapInPandas(scan, schema)
        .drop("_cluster")
    )
