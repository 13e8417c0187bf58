"""Connected components of a link table, by Spark joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.sources.files import cut_lineage


def _stars(edges: DataFrame, low_only: bool) -> DataFrame:
    """Tie neighbours to the smallest node each node sees.

    With ``low_only`` a node's smaller neighbours (and itself) move to their minimum, else
    its larger ones do. Both keep the components; in turn they flatten them to stars.
    """
    both = edges if low_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(
        F.col("a").alias("node"), F.least("a", "m").alias("m")
    )
    moved = both.join(least, both["a"] == least["node"])
    if low_only:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def component_roots(edges: DataFrame, job: str) -> DataFrame:
    """(node, root) for each linked node that isn't the smallest of its component.

    ``edges`` has bigint columns ``a`` and ``b``, either way round; loops and repeats are
    harmless. Each round is stored in the shared folder, so lost executors cost one round.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = cut_lineage(edges.where("a > b").distinct(), job)
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = summary
        edges = cut_lineage(_stars(_stars(edges, low_only=False), low_only=True), job)
