"""How much closer a document is to target text than to the rest, by two word-pair models.

Both models count words and word pairs over whole texts, one over the documents chosen as
target and one over all others. They share the smoothing, so the difference of their losses
at a word reflects the text alone.

Every word and pair has a count of its own. The counts are a table, dealt into parts by a hash
of the word or pair. Documents are read in chunks; a chunk asks each part once for the
distinct words and pairs it needs, so a common word costs no more than a rare one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.decontamination import words_of
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

# Weight of single-word frequencies in a pair's probability, in words.
PRIOR = 100.0
# The table has 2^10 parts, and more from 32 GB of text on.
_PART_BITS = 10
_PART_BYTES = 1 << 25
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ONE = np.uint64(1)
# Stands before the first word of each text.
_START = b""
_START_KEY = np.uint64(xxhash.xxh64_intdigest(_START)) | _ONE


@dataclass
class Chunk:
    """Texts as numbers of their words; 0 stands before each text's first word."""

    hashes: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> Chunk:
        numbers: defaultdict = defaultdict(count().__next__)
        ids = [np.array([numbers[_START]], np.int32)[:0]]
        for text in texts.cast(pa.binary()):
            words = words_of(text.as_py())
            words = [_START, *words] if words else words
            ids.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
        return Chunk(hashes, np.concatenate(ids), np.array(list(map(len, ids[1:])), np.int64))

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the words and pairs, each number's place in them, and each pair's.

        A key is a 63-bit hash and a last bit that is set for single words.
        """
        at = np.flatnonzero(self.ids)
        pairs, place = np.unique(self.ids[at - 1].astype(np.int64) << 32 | self.ids[at], return_inverse=True)
        both = self.hashes[pairs >> 32] * _MIX + self.hashes[pairs & 0xFFFFFFFF]
        keys = np.concatenate([self.hashes | _ONE, both & ~_ONE])
        order = np.argsort(keys)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return keys[order], rank[self.ids], rank[len(self.hashes) :][place]


@dataclass
class PairModels:
    """Counts of the target and the other documents, in this order.

    ``counts`` has a row for each part: the sorted keys and their counts as packed numbers.
    """

    counts: DataFrame
    part_bits: int
    vocabulary: int
    totals: tuple[int, int]


def _store(df: DataFrame, **options) -> DataFrame:
    """``df`` stored and read again; what was exchanged to compute it is deleted at once."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return cut_lineage(df, "cross_entropy", **options)
    finally:
        conf.set(name, before)


def _by_part(keys: np.ndarray, bits: int, **columns: np.ndarray) -> dict[str, pa.Array]:
    """Sorted keys and their columns, cut into the parts that have any."""
    edges = np.searchsorted(keys, np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
    edges = np.append(edges, len(keys))
    parts = np.flatnonzero(np.diff(edges))
    return {"part": pa.array(parts, pa.int64())} | {
        name: pa.array([pack(values[edges[p] : edges[p + 1]]) for p in parts], pa.binary())
        for name, pack, values in [("keys", _pack_keys, keys), *((n, _pack, v) for n, v in columns.items())]
    }


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Neighbouring rows with the same first column."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    return groupby(rows, lambda row: row[0].as_py())


def _pack(values: np.ndarray) -> bytes:
    """Numbers compressed by the place of their bytes, as most high bytes are 0."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _numbers(packed: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    data, width = packed.as_buffer(), np.dtype(kind).itemsize
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * width, "zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _keys(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_numbers(packed, np.uint64), dtype=np.uint64)


def _add_up(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, *counts = map(np.concatenate, zip(*held))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], *(np.add.reduceat(c[order], first) for c in counts)


def fit(docs: DataFrame) -> PairModels:
    """Count over every row of ``docs`` (text, target as boolean; null is not target)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(_PART_BITS, (size // _PART_BYTES).bit_length())

    def count_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = Chunk.of(batch.column("text"))
            keys, word, pair = chunk.keys()
            target = np.repeat(np.array([t is True for t in batch.column("target").to_pylist()], bool), chunk.sizes)
            places, mine = np.append(word, pair), np.append(target, target[chunk.ids > 0])
            yield pa.RecordBatch.from_pydict(_by_part(
                keys, bits, target=np.bincount(places[mine], minlength=len(keys)),
                other=np.bincount(places[~mine], minlength=len(keys)),
            ))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _grouped(batches):
            held, waiting = [], 0
            for _, keys, target, other in rows:
                held.append((_keys(keys), _numbers(target), _numbers(other)))
                waiting += len(held[-1][0])
                if waiting > max(1 << 20, len(held[0][0])):
                    held, waiting = [_add_up(held)], 0
            keys, *counts = _add_up(held)
            words = (keys & _ONE).astype(bool) & (keys != _START_KEY)
            yield pa.RecordBatch.from_pydict({
                "part": [part], "keys": [_pack_keys(keys)], "target": [_pack(counts[0])],
                "other": [_pack(counts[1])], "words": [int(words.sum())],
                "target_words": [int(counts[0][words].sum())], "other_words": [int(counts[1][words].sum())],
            })

    packed = "part bigint, keys binary, target binary, other binary"
    counted = docs.select("text", "target").mapInArrow(count_chunk, packed)
    counts = _store(counted.repartition("part").sortWithinPartitions("part").mapInArrow(
        add_up, f"{packed}, words bigint, target_words bigint, other_words bigint"
    ))
    words, *totals = (n or 0 for n in counts.agg(F.sum("words"), F.sum("target_words"), F.sum("other_words")).first())
    return PairModels(counts.select("part", "keys", "target", "other"), bits, words, tuple(totals))


def _own_counts(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How often each value occurs in its own text."""
    _, place, counts = np.unique(owner << 32 | values, return_inverse=True, return_counts=True)
    return counts[place]


def _losses(chunk: Chunk, counts: list[np.ndarray], totals: tuple[int, int], vocabulary: int) -> np.ndarray:
    """Mean loss per word of each text, from the counts of the chunk's keys in both models.

    The axes are the model, whether the text itself was counted in it and is now taken out,
    and the text.
    """
    _, word, pair = chunk.keys()
    n_words = np.maximum(chunk.sizes - 1, 0)
    owner = np.repeat(np.arange(len(chunk.sizes)), chunk.sizes)
    at = np.flatnonzero(chunk.ids)
    own_words, owner = _own_counts(owner, word), owner[at]
    own_pairs = _own_counts(owner, pair)
    out = np.zeros((2, 2, len(n_words)))
    for k, out_of in ((k, out_of) for k in (0, 1) for out_of in (0, 1)):
        words = np.maximum(counts[k][word] - out_of * own_words, 0)
        pairs = np.maximum(counts[k][pair] - out_of * own_pairs, 0)
        # One more word stands for all that were never counted.
        alone = (words[at] + 1) / (np.maximum(totals[k] - out_of * n_words, 0) + vocabulary + 1)[owner]
        p = (pairs + PRIOR * alone) / (np.maximum(words[at - 1], pairs) + PRIOR)
        out[k, out_of] = np.bincount(owner, -np.log(p), len(n_words)) / np.maximum(n_words, 1)
    return out


def score(docs: DataFrame, models: PairModels, target: DataFrame) -> DataFrame:
    """(doc_id, n_words, target_loss, other_loss, score) of each row of ``docs``.

    ``score`` is the loss of the other documents' model less that of the target's, per word:
    above 0, a text is closer to the target. A document never counts for itself: it is taken
    out of the model that it was counted in, which ``target`` (doc_id) tells. Null texts and
    texts without words score 0.
    """
    bits, totals, vocabulary = models.part_bits, models.totals, models.vocabulary
    names = ["target", "target_without", "other", "other_without"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk, ids = Chunk.of(batch.column("text")), batch.column("doc_id")
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 *(pa.array([_pack(x)], pa.binary()) for x in (chunk.hashes, chunk.ids, chunk.sizes))],
                names=["doc_ids", "hashes", "ids", "sizes"],
            )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in _grouped(batches):
            for _, hashes, ids in rows:
                chunk = Chunk(_numbers(hashes, np.uint64), _numbers(ids, np.int32), np.zeros(0, np.int64))
                asked = _by_part(chunk.keys()[0], bits)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([name] * len(asked["part"]), pa.int64()), **asked})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _grouped(batches):
            known, counts = np.zeros(0, np.uint64), [np.zeros(1, np.int64)] * 2
            for _, chunk, keys, *packed in rows:
                keys = _keys(keys)
                if not chunk.is_valid:  # the part itself comes first
                    known, counts = keys, [np.append(_numbers(c), 0) for c in packed]
                    continue
                at = np.searchsorted(known, keys)
                at[np.append(known, _ONE)[at] != keys] = len(known)
                yield pa.RecordBatch.from_pydict({
                    "chunk": pa.array([chunk.as_py()], pa.int64()), "part": pa.array([part], pa.int64()),
                    "target": [_pack(counts[0][at])], "other": [_pack(counts[1][at])],
                })

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches):
            *_, doc_ids, hashes, ids, sizes = next(rows)  # the texts come before the answers
            chunk = Chunk(_numbers(hashes, np.uint64), _numbers(ids, np.int32), _numbers(sizes))
            answers = [(_numbers(row[2]), _numbers(row[3])) for row in rows]
            counts = [np.concatenate([np.zeros(0, np.int64), *(a[k] for a in answers)]) for k in (0, 1)]
            losses = _losses(chunk, counts, totals, vocabulary)
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(np.maximum(chunk.sizes - 1, 0)), *map(pa.array, losses.reshape(4, -1))],
                names=["doc_id", "n_words", *names],
            )

    numbered = docs.select("doc_id", "text").mapInArrow(
        number, f"doc_ids array<{kind}>, hashes binary, ids binary, sizes binary"
    )
    # Each row holds megabytes, so few of them make a row group.
    chunks = _store(
        numbered.withColumn("chunk", F.monotonically_increasing_id()), **{"parquet.block.row.count.limit": 8}
    )
    asked = chunks.select("chunk", "hashes", "ids").mapInArrow(ask, "chunk bigint, part bigint, keys binary")
    answers = _store(
        models.counts.unionByName(asked, allowMissingColumns=True).select("part", "chunk", "keys", "target", "other")
        .repartition("part").sortWithinPartitions("part", F.asc_nulls_first("chunk"))
        .mapInArrow(answer, "chunk bigint, part bigint, target binary, other binary")
    )
    losses = (
        answers.unionByName(chunks, allowMissingColumns=True)
        .select("chunk", "part", "target", "other", "doc_ids", "hashes", "ids", "sizes")
        .repartition("chunk").sortWithinPartitions("chunk", F.asc_nulls_first("part"))
        .mapInArrow(apply, f"doc_id {kind}, n_words bigint, " + ", ".join(f"{n} double" for n in names))
    )
    mine = target.select(F.col("doc_id").alias("target_id")).distinct()
    is_target = F.col("target_id").isNotNull()
    return losses.join(mine, losses["doc_id"] == mine["target_id"], "left").select(
        "doc_id", "n_words",
        F.when(is_target, F.col("target_without")).otherwise(F.col("target")).alias("target_loss"),
        F.when(is_target, F.col("other")).otherwise(F.col("other_without")).alias("other_loss"),
    ).withColumn("score", F.col("other_loss") - F.col("target_loss"))


def run_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed documents, with those labelled as of high quality as target."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    good = load(spark, data_dir, "labels").where("quality = 1").select("doc_id")
    flags = good.distinct().select(F.col("doc_id").alias("good_id"), F.lit(True).alias("target"))
    marked = docs.join(flags, docs["doc_id"] == flags["good_id"], "left").select("text", "target")
    return score(docs, fit(marked), good)
