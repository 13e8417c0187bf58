"""Aggregations. All are hash or sort aggregates with a partial (map-side) step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, where: Column | None = None, name: str = "count") -> DataFrame:
    """One row: the number of rows, optionally of those where ``where`` is true."""
    if where is not None:
        df = df.filter(where)
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys, name: str = "count") -> DataFrame:
    """Row count per key."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize(df: DataFrame, keys, sums: dict[str, str] | None = None,
              avgs: dict[str, str] | None = None,
              counts: dict[str, str | None] | None = None) -> DataFrame:
    """SUM, AVG and COUNT per group; each dict maps output name to input column.

    NULLs are skipped; an all-NULL sum is NULL. A count with input ``None`` counts rows.
    """
    aggs = []
    for out, src in (sums or {}).items():
        aggs.append(F.sum(src).alias(out))
    for out, src in (counts or {}).items():
        aggs.append((F.count(F.lit(1)) if src is None else F.count(src)).alias(out))
    for out, src in (avgs or {}).items():
        aggs.append(F.avg(src).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def max_per_group(df: DataFrame, keys, cols: dict[str, str]) -> DataFrame:
    """MAX per group (or globally when ``keys`` is empty); ``cols`` maps output to input."""
    aggs = [F.max(src).alias(out) for out, src in cols.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def distinct_values(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols).distinct()


def count_distinct(df: DataFrame, col: str, name: str = "count") -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(col).alias(name))


def approx_distinct(df: DataFrame, col: str, keys=(), rsd: float = 0.05,
                    name: str = "estimate") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL values, per group.

    The sketches are merged map-side, so no group is ever gathered in one place.
    """
    est = F.approx_count_distinct(col, rsd).cast("double").alias(name)
    return df.groupBy(*keys).agg(est) if keys else df.agg(est)


def keyed_totals(df: DataFrame, keys: dict[str, Column], amount: str,
                 where: Column | None = None) -> DataFrame:
    """Filter, then per key the summed ``amount`` (NULLs skipped) and the row count.

    The map-and-reduce form of hourly revenue: Spark's partial aggregate is the
    map-side combine, the final aggregate the reduce.
    """
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(
        F.sum(amount).alias("revenue"), F.count(F.lit(1)).alias("count")
    )
