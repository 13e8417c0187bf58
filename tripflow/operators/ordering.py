"""Dedupe, ranking, top-k and unions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Keep one row per ``keys``: the first by ``order_by`` ascending, NULLs first.

    Rows with NULL keys form their own groups. The survivor is the minimum of a struct of
    the order columns followed by the rest, an aggregate Spark combines map-side, so a
    key holding a large share of the rows is reduced before any shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_row")
    first = df.groupBy(*keys).agg(F.min(packed).alias("_row"))
    return first.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in order_by + rest]).select(
        *df.columns
    )


def rank_by_count(counts: DataFrame, value: str, rank_name: str = "rank") -> DataFrame:
    """RANK by ``value`` descending (NULLs last): ties share a rank and leave gaps.

    A row's rank is one plus the number of rows with a larger value. Only the distinct
    values and their multiplicities pass through the single ordered window; for counts of
    N rows there are at most about sqrt(2N) of them, so the window stays small however
    many groups are ranked. The ranks are joined back on the value.
    """
    levels = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.desc_nulls_last(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = levels.select(
        F.col(value).alias("_level"),
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_name),
    )
    return counts.join(ranks, counts[value].eqNullSafe(ranks["_level"]), "inner").drop("_level")


def top_k(df: DataFrame, by, k: int) -> DataFrame:
    """The first ``k`` rows in the order ``by`` (columns); planned as a top-k, not a full sort."""
    return df.orderBy(*by).limit(k)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def union_common(frames_by_tag: dict[str, DataFrame], tag_col: str) -> DataFrame:
    """Union the columns all frames share, in the first frame's order, tagging each source."""
    frames = list(frames_by_tag.values())
    common = [c for c in frames[0].columns if all(c in f.columns for f in frames[1:])]
    return union_all(
        *[f.select(*common).withColumn(tag_col, F.lit(tag)) for tag, f in frames_by_tag.items()]
    )
