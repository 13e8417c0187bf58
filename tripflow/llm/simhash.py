"""Near-duplicate documents by SimHash fingerprints compared as vertical bit planes.

Fingerprints that differ in few bits agree on at least one band of bits, so only those
sharing a band are compared. A block of fingerprints is stored as 64 bit planes; each
plane updates the distances to all of them at once in bitwise counters, and a slab of the
block is left as soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.components import component_roots
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

SHINGLE = 3
RADIUS = 3
SEED = 42
# Fingerprints compared with each other in one block; larger bands are cut into such parts.
BLOCK = 4096
_SLAB = 256


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of the word shingles of UTF-8 text, repeats counted; 0 without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    first = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle, len(words))
    spans = zip(first[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, print) of each row of ``docs``; ``print`` is the fingerprint as a signed long."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "print"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, print bigint")


def near(prints: np.ndarray, radius: int) -> np.ndarray:
    """Row i, bit j (packed, little end first) is set if prints i and j differ in <= radius bits."""
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((width * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype("<u8").view(np.uint8), bitorder="little").reshape(n, 64)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    real = np.packbits(np.arange(width * 64) < n, bitorder="little").view("<u8")
    levels = max(1, radius.bit_length())
    start = (1 << levels) - (radius + 1)  # counters overflow exactly beyond the radius
    out = np.zeros((n, width), np.uint64)
    for at in range(0, n, _SLAB):
        own = bits[at : min(n, at + _SLAB)]
        shape = (len(own), width)
        flips = np.where(own.T.astype(bool), np.uint64(2**64 - 1), np.uint64(0))
        counter = [
            np.full(shape, 2**64 - 1 if start >> level & 1 else 0, np.uint64) for level in range(levels)
        ]
        over = np.broadcast_to(~real, shape).copy()
        for k in range(64):
            carry = planes[k] ^ flips[k][:, None]
            for digit in counter:
                overflow = carry & digit
                digit ^= carry
                carry = overflow
            over |= carry
            if k % 8 == 7 and (over == np.uint64(2**64 - 1)).all():
                break
        out[at : at + len(own)] = ~over
    return out


def spanning_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that join all prints reachable over differences within the radius."""
    rows = near(prints, radius)
    degree = np.zeros(len(prints), np.int64)
    for at in range(0, len(prints), _SLAB):
        part = rows[at : at + _SLAB].view(np.uint8)
        degree[at : at + len(part)] = np.unpackbits(part, axis=1).sum(axis=1)
    waiting = degree > 1
    nodes, roots = [], []
    for root in np.flatnonzero(waiting):
        if not waiting[root]:
            continue
        reached = np.array([root])
        waiting[root] = False
        while len(reached):
            joined = np.bitwise_or.reduce(rows[reached], axis=0).view(np.uint8)
            found = np.unpackbits(joined, bitorder="little")[: len(prints)].astype(bool) & waiting
            reached = np.flatnonzero(found)
            waiting[reached] = False
            nodes.append(prints[reached])
            roots.append(np.full(len(reached), prints[root]))
    empty = np.zeros(0, prints.dtype)
    return np.concatenate([empty, *nodes]), np.concatenate([empty, *roots])


def _compare(radius: int):
    """Compares the prints of each cell; small neighbouring cells share a block."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(prints: np.ndarray) -> pa.RecordBatch:
            a, b = spanning_links(np.unique(prints).view(np.uint64), radius)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"]
            )

        held = np.zeros(0, np.int64)
        last = None
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            prints = batch.column("print").to_numpy()
            cuts = np.flatnonzero(np.diff(cells)) + 1
            if last is not None and len(cells) and cells[0] != last:
                cuts = np.concatenate([[0], cuts])
            at = 0
            for cut in cuts.tolist():
                if len(held) + cut - at >= 512:  # whole cells only, so no pair is missed
                    yield links(np.concatenate([held, prints[at:cut]]))
                    held, at = held[:0], cut
            held = np.concatenate([held, prints[at:]])
            last = cells[-1] if len(cells) else last
        if len(held):
            yield links(held)

    return compare


def near_links(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``print`` values within the radius.

    With ``radius`` + 1 bands, two such prints agree on one. A band value held by more than
    ``block`` prints is cut into parts, and each pair of parts is a cell of its own, so no
    task compares more than two parts at a time and no pair is left out.
    """
    edges = [round(i * 64 / (radius + 1)) for i in range(radius + 2)]
    bands = F.array(*(
        F.xxhash64(F.lit(a), F.shiftrightunsigned("print", a).bitwiseAND((1 << (b - a)) - 1))
        for a, b in zip(edges, edges[1:])
    )) if radius else F.array(F.xxhash64("print"))
    rows = prints.select("print", F.explode(bands).alias("band"))
    large = rows.groupBy("band").count().where(F.col("count") > block)
    parts = F.coalesce(F.ceil(F.col("count") / block), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    cells = (
        rows.join(large, "band", "left")
        .select("band", "print", parts.alias("parts"))
        .select("band", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select(F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "print")
    )
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        _compare(radius), "a bigint, b bigint"
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """Each row's fingerprint and the smallest doc_id reachable over near-equal fingerprints.

    Documents without words (null, empty, blank) have fingerprint 0 and are linked like any
    other. Equal fingerprints are linked without being compared, however many there are.
    Repeated rows are kept; a null doc_id is never the smallest unless no other is there.
    """
    prints = cut_lineage(fingerprints(docs, shingle), "simhash")
    nodes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash")
    roots = component_roots(near_links(nodes, radius), "simhash")
    rooted = nodes.join(roots, nodes["print"] == roots["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("print").alias("known"), "component_id")
    return prints.join(named, prints["print"] == named["known"]).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that of the smallest id.

    Columns stay as they are. Texts decide alone: rows that share an id, or have none, stay if
    their texts differ enough. Of rows with equal id and text one stays.
    """
    # Ids may repeat or be null, so a row goes by its id and text, rows without an id last.
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", F.xxhash64("text").alias("hash"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, radius)
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("kept_key")).count()
    first = cut_lineage(first, "simhash")
    kept = docs.withColumn("kept_key", key).join(first, "kept_key", "left_semi")
    if first.where("count > 1").limit(1).count():
        kept = kept.dropDuplicates(["kept_key"])
    return kept.select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash groups of the landed documents."""
    return near_duplicates(load(spark, data_dir, "documents"))
