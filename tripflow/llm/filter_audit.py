"""What each text filter removes in every order the filters could run in.

A document fails some set of filters. Each set has one wide integer with a 64-bit field for
every step of every order, which is 1 where that step removes the document. The sum of these
integers over a part of the corpus holds all its removals at once, and every other figure of
the report follows from them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

# A: few words, B: repetitive, C: shouting, D: markup signs, E: copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SIGNS = b"#$%&*|"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# UTF-8 bytes that continue a character.
_CONTINUATION = bytes(range(0x80, 0xC0))
_FIELD_BITS = 64


def failed_filters(text: bytes) -> int:
    """Bit i is set if a UTF-8 text fails filter i of A to D. White space is ASCII's."""
    words = text.split()
    chars = len(text.translate(None, _CONTINUATION))
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITAL_PERCENT * chars) << 2
        | (len(text.translate(None, SIGNS)) < len(text)) << 3
    )


def apply_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed) of each document, its source being its part.

    ``failed`` has bit i set if filter i of FILTERS rejects the document. A null text is empty
    and a null source is the part ''. Of equal texts, those of the smallest doc_id pass filter
    E; a document without an id passes it too, as no id is smaller.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("part"),
                pa.array([failed_filters(t) for t in texts], pa.int32()),
                pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
            ], names=["doc_id", "part", "failed", "digest"])

    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("source", F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    judged = cut_lineage(
        rows.mapInArrow(judge, "doc_id bigint, part string, failed int, digest binary"), "filter_audit"
    )
    # Joined on both columns, a text that a third of all documents share is no hot key.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return judged.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", F.when(copy, F.col("failed") + 16).otherwise(F.col("failed")).alias("failed")
    )


def wide_counters(filters: str) -> list[int]:
    """For each set of failed filters, the integer whose fields mark the steps that remove it."""
    counters = [0] * (1 << len(filters))
    for i, order in enumerate(permutations(range(len(filters)))):
        for failed in range(1, len(counters)):
            step = next(s for s, name in enumerate(order) if failed >> name & 1)
            counters[failed] |= 1 << _FIELD_BITS * (i * len(filters) + step)
    return counters


def audit(judged: DataFrame, losses: list[str], filters: str = FILTERS) -> DataFrame:
    """Removals per part, order of the filters and step.

    ``judged`` has ``part``, ``failed`` (bits as in ``apply_filters``) and a boolean column for
    each name in ``losses``, whose true rows are counted apart as ``<name>_lost``. Only counts
    per part and set of failed filters are exchanged, so parts may be of any size.
    """
    counts = judged.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), *(F.count_if(F.col(name)).alias(name) for name in losses)
    )
    # At most one entry for each set of failed filters.
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", *losses)).alias("sets"))
    counters = wide_counters(filters)
    orders = np.array(list(permutations(range(len(filters)))))
    names = ["".join(filters[i] for i in order) for order in orders]
    schema = pa.schema([
        ("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
        *((name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails")),
        *((f"{name}_lost", pa.int64()) for name in losses), ("shapley", pa.int64()),
    ])

    def unpack(total: int) -> np.ndarray:
        return np.frombuffer(total.to_bytes(orders.size * _FIELD_BITS // 8, "little"), "<i8").reshape(orders.shape)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(*(c.to_pylist() for c in batch.columns)):
                removed, *lost = (
                    unpack(sum(s[column] * counters[s["failed"]] for s in sets)) for column in ("documents", *losses)
                )
                # Whatever fails a filter is removed if it runs first; what only it removes, if it runs last.
                fails, unique, shapley = (np.zeros(len(filters), np.int64) for _ in range(3))
                fails[orders[:, 0]] = removed[:, 0]
                unique[orders[:, -1]] = removed[:, -1]
                np.add.at(shapley, orders, removed)
                kept = sum(s["documents"] for s in sets) - removed.cumsum(axis=1)
                figures = [kept, removed, fails[orders] - removed, unique[orders], *lost, shapley[orders]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([part] * orders.size), pa.array(np.repeat(names, len(filters)).tolist()),
                    pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names))),
                    *(pa.array(figure.ravel()) for figure in figures),
                ], schema=schema)

    columns = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'int' if f.type == pa.int32() else 'bigint'}"
                        for f in schema)
    return parts.mapInArrow(report, columns)


def run_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact in each source of the landed documents."""
    labels = load(spark, data_dir, "labels").groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = apply_filters(load(spark, data_dir, "documents")).join(labels, "doc_id", "left")
    return audit(judged, ["good", "toxic"])
