"""Toxic spans and document scores from a linear-chain model of word labels.

Only documents carry labels, so words are labelled first: in toxic documents, those that
occur in toxic documents far more often than chance allows, or whose beginning does, which
covers the many forms of one stem. The chain learns these labels with each word's
neighbours; its marginals then score every word of every document.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import crf
from tripflow.llm.decontamination import WORD, words_of
from tripflow.llm.sharing import Shared
from tripflow.sources.tables import load

# Labelled documents the model is fitted on, at most; all others are scored alone.
SAMPLE = 4000
# Toxic and clean documents of the sample whose words train the chain, at most each.
CHAIN_DOCUMENTS = 250
# Share of the toxic documents a telling word must occur in; copies of one document share
# rare words that say nothing about others.
MIN_SHARE = 0.02
# Bytes of the word beginnings that are looked at beside the whole word.
STEMS = (4, 5, 7)
_SLOTS = 1 << 17
# Words handled together.
_GROUP_WORDS = 300_000


@dataclass
class ToxicityModel:
    chain: crf.LinearChain
    # Of a constant, the log of the expected toxic words, the likeliest word, and their density.
    calibration: np.ndarray


def word_features(words: list[bytes]) -> np.ndarray:
    """Hashed features that each word brings to itself: it, its beginnings, and 0 for any word.

    What all words share tells the model that unknown words are most likely harmless.
    """

    def hashed(units) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, units), np.int64, len(words)) % (_SLOTS - 1) + 1

    stems = (hashed([w[:size] for w in words]) + k * _SLOTS for k, size in enumerate(STEMS, 3))
    return np.stack([hashed(words), *stems, np.zeros(len(words), np.int64)], axis=1)


def sequences(texts: list[list[bytes]]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts' distinct words, the number of each word in turn, and where texts start."""
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for t in texts for w in t], np.int64)
    first = np.zeros(len(ids) + 1, bool)
    first[np.cumsum([0, *map(len, texts)])[:-1]] = True
    return list(number), ids, first[:-1]


def neighbours(ids: np.ndarray, first: np.ndarray, none: int) -> tuple[np.ndarray, np.ndarray]:
    """The number before and after each word in its text; ``none`` at its ends."""
    before, after = np.full_like(ids, none), np.full_like(ids, none)
    before[1:] = np.where(first[1:], none, ids[:-1])
    after[:-1] = np.where(first[1:], none, ids[1:])
    return before, after


def units_of(word: bytes) -> list[tuple[int, bytes]]:
    """The word itself and its beginnings, told apart by their length limit."""
    return [(0, word), *((size, word[:size]) for size in STEMS if len(word) >= size)]


def _all_units(text: list[bytes]) -> set[tuple[int, bytes]]:
    return {u for w in set(text) for u in units_of(w)}


def telling_units(texts: list[list[bytes]], toxic: np.ndarray) -> set[tuple[int, bytes]]:
    """Words and beginnings tied to toxic documents too closely for chance among so many."""
    share = toxic.mean() if len(toxic) else 0.0
    if not 0 < share < 1:
        return set()
    inside = Counter(u for text, bad in zip(texts, toxic) if bad for u in _all_units(text))
    tried = sum(n > 1 for n in inside.values())
    common = max(2, MIN_SHARE * toxic.sum())
    inside = {unit: n for unit, n in inside.items() if n >= common}
    everywhere = Counter(u for text in texts for u in _all_units(text) if u in inside)
    needed = math.log(tried + 1) + 2
    found = set()
    for word, a in inside.items():
        n = everywhere[word]
        rate = a / n
        if rate > share:
            rest = (n - a) * math.log((1 - rate) / (1 - share)) if a < n else 0.0
            if a * math.log(rate / share) + rest > needed:
                found.add(word)
    return found


def summaries(chain: crf.LinearChain, texts: list[list[bytes]]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Per text the inputs of its score, and the probability of each word being toxic."""
    words, ids, first = sequences(texts)
    own = word_features(words)
    # Weights are summed once per distinct word; the last row stands for no word.
    alone = np.append(chain.scores(own), np.zeros((1, 2)), axis=0)
    before, after = (np.append(chain.weights[own[:, 0] + k * _SLOTS], chain.weights[[k * _SLOTS]], axis=0) for k in (1, 2))
    behind, ahead = neighbours(ids, first, len(words))
    toxic = chain.marginals(alone[ids] + before[behind] + after[ahead], first)[1]
    by_text = np.split(toxic, np.cumsum([len(t) for t in texts])[:-1])
    # Only words likelier toxic than not count, so many doubtful ones never add up.
    sure = [np.maximum(2 * p - 1, 0) for p in by_text]
    rows = [
        (1.0, math.log1p(p.sum()), p.max(), math.log1p(1000 * p.mean())) if len(p) else (1.0, 0.0, 0.0, 0.0)
        for p in sure
    ]
    return np.array(rows).reshape(-1, 4), by_text


def _logistic(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (labels - p) - 0.1 * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(bend, slope), -5, 5)
    return weights


def fit(texts: list[bytes | None], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled documents; without any, every document scores near 0."""
    words = [words_of(t) for t in texts]
    labels = np.array(toxic, np.int64)
    telling = telling_units(words, labels)
    chosen = [i for k in (1, 0) for i in np.flatnonzero(labels == k)[:CHAIN_DOCUMENTS]]
    distinct, ids, first = sequences([words[i] for i in chosen])
    own = np.append(word_features(distinct), np.zeros((1, 2 + len(STEMS)), np.int64), axis=0)
    behind, ahead = neighbours(ids, first, len(distinct))
    features = np.column_stack([own[ids], own[behind, 0] + _SLOTS, own[ahead, 0] + 2 * _SLOTS])
    marked = np.array([labels[i] == 1 and not telling.isdisjoint(units_of(w)) for i in chosen for w in words[i]], np.int64)
    chain = crf.fit(features, first, marked, (3 + len(STEMS)) * _SLOTS)
    if not len(labels):
        return ToxicityModel(chain, np.array([-5.0, 0.0, 0.0, 0.0]))
    inputs = [summaries(chain, words[at : at + 200])[0] for at in range(0, len(words), 200)]
    return ToxicityModel(chain, _logistic(np.concatenate(inputs), labels))


def fit_tables(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on up to ``sample`` documents, picked by a hash of their id, that ``labels`` covers.

    Documents whose crc32 of the id is a multiple of 5 are left out for evaluation.
    """
    known = labels.where("toxic is not null").where(~is_held_out(labels["doc_id"])).select(
        F.col("doc_id").alias("label_id"), F.col("toxic").cast("int").alias("toxic")
    )
    known = known.distinct().orderBy(F.xxhash64("label_id"), "label_id", "toxic").limit(sample)
    rows = (
        docs.join(F.broadcast(known), docs["doc_id"] == known["label_id"])  # at most `sample` rows
        .select("label_id", "text", "toxic").orderBy("label_id", "toxic", "text").limit(sample).collect()
    )
    return fit([r.text and r.text.encode() for r in rows], [r.toxic for r in rows])


def is_held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def offsets(text: str, toxic: np.ndarray) -> list[int]:
    """Start and end characters, in turn, of the runs of words that are likelier toxic than not."""
    bad = np.concatenate([[False], toxic >= 0.5, [False]])
    edges = np.flatnonzero(np.diff(bad)).tolist()
    if not edges:
        return []
    words = [m.span() for m in WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    return [x for a, b in zip(edges[::2], edges[1::2]) for x in (words[a][0], words[b - 1][1])]


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every column of ``docs`` in a struct ``row``, with ``score`` and toxic ``spans``.

    Null and empty texts, and texts without words, score as a document without toxic words.
    """
    shared = Shared(docs.sparkSession, model)

    def groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
        at = held = 0
        for i, size in enumerate(sizes.tolist()):
            held += size
            if held >= 6 * _GROUP_WORDS:
                yield at, i + 1
                at, held = i + 1, 0
        if at < len(sizes):
            yield at, len(sizes)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            sizes = pa.compute.binary_length(batch.column("text").cast(pa.binary()))
            for start, end in groups(sizes.fill_null(0).to_numpy(zero_copy_only=False)):
                part = batch.slice(start, end - start)
                texts = part.column("text").to_pylist()
                inputs, toxic = summaries(model.chain, [words_of(t and t.encode()) for t in texts])
                p = 1 / (1 + np.exp(-inputs @ model.calibration))
                spans = [offsets(t, own) if t else [] for t, own in zip(texts, toxic)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("text"), pa.array(p), pa.array(spans, pa.list_(pa.int32()))],
                    names=["row", "text", "score", "spans"],
                )

    rows = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), "text")
    schema = rows.withColumns({"score": F.lit(0.0), "spans": F.array(F.lit(0))}).schema
    return rows.mapInArrow(apply, schema)


def remove_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more; columns stay as they are."""
    return score(docs, model).where(F.col("score") < threshold).select(*(
        F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns
    ))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the landed documents, learned from the label table."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_tables(docs, load(spark, data_dir, "labels"))
    doc_id = F.col("row.doc_id")
    return score(docs, model).select(
        doc_id.alias("doc_id"), is_held_out(doc_id).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans",
    )
