"""Language of texts from Bloom filters that answer for all languages at once.

Each filter slot holds one bit per language. The slots of an n-gram, combined by AND, give
the languages it is common in; counting the bits over a text gives hits per language, which
are corrected for the hits that chance alone would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.sharing import Shared
from tripflow.sources.tables import load

# An n-gram is common in a language if it makes up this share of the language's n-grams, and
# a quarter of its highest share in any. So a language has at most 1 / MIN_SHARE of them.
MIN_SHARE = 2e-5
MIN_RATIO = 0.25
HASHES = 3
UNKNOWN = "und"
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)
_LETTERS = np.array([chr(c).isalpha() for c in range(0x110000)])


def grams_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter 3-grams of all texts as numbers, and the text each belongs to.

    Texts are lower-cased and anything but letters is a word border. An n-gram has a letter
    in its middle, so words of one letter have one too.
    """
    low = [t.lower() for t in texts]
    codes = np.frombuffer(("\0" + "\0".join(low) + "\0").encode("utf-32-le", "surrogatepass"), "<u4")
    owner = np.repeat(np.arange(len(low)), [len(t) + 1 for t in low])
    letters = _LETTERS[codes]
    codes = np.where(letters, codes, 0).astype(np.uint64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    return grams[letters[1:-1]], owner[:-1][letters[1:-1]]


@dataclass
class LanguageFilter:
    names: list[str]
    # Slots x words of 64 languages.
    slots: np.ndarray
    # Share of slots with a language's bit, to the power of the hashes: hits by chance.
    chance: np.ndarray
    # Share of a language's own n-grams that are common in it.
    usual: np.ndarray

    def places(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        shift = np.uint64(64 - (len(self.slots) - 1).bit_length())
        for mix in _MIX[:HASHES]:
            mixed = grams * np.uint64(mix)
            yield ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(_MIX[-1])) >> shift

    def hits(self, grams: np.ndarray, owner: np.ndarray, n_texts: int) -> np.ndarray:
        """How many n-grams of each text are common in each language (texts x languages)."""
        masks = None
        for place in self.places(grams):
            found = self.slots[place]
            masks = found if masks is None else masks & found
        return np.stack([
            np.bincount(owner, (masks[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1), n_texts)
            for k in range(len(self.names))
        ], axis=1)

    def decide(self, texts: list[str]) -> list[tuple[str, float]]:
        """The best language of each text and how sure it is, from 0 to 1."""
        grams, owner = grams_of(texts)
        sizes = np.bincount(owner, minlength=len(texts))
        if not self.names:
            return [(UNKNOWN, 0.0)] * len(texts)
        found = self.hits(grams, owner, len(texts)) / np.maximum(sizes, 1)[:, None]
        share = np.clip((found - self.chance) / (1 - self.chance) / self.usual, 0, 1)
        best = share.argmax(axis=1)
        # A text of unseen n-grams only still gets the language that comes first by name.
        sure = share[np.arange(len(texts)), best]
        return [(self.names[b], float(s)) if n else (UNKNOWN, 0.0) for b, s, n in zip(best, sure, sizes)]


def gram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n): how often each n-gram occurs in the texts of each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs.tolist()):
                grams, _ = grams_of(texts[langs == lang].tolist())
                grams, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                    names=["lang", "gram", "n"],
                )

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram bigint, n bigint")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def build_filter(docs: DataFrame) -> LanguageFilter:
    """Fit on every row of ``docs`` with a ``lang`` and a ``text``."""
    counts = gram_counts(docs)
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    names = sorted(totals)
    if not names:
        return LanguageFilter([], np.zeros((1, 1), np.uint64), np.zeros(0), np.ones(0))
    total = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))
    shares = counts.select("lang", "gram", (F.col("n") / total[F.col("lang")]).alias("share"))
    top = shares.groupBy("gram").agg(
        F.max("share").alias("top"), F.collect_list(F.struct("lang", "share")).alias("langs")
    )  # one entry per language and n-gram
    common = top.where(F.col("top") >= MIN_SHARE).select("gram", "top", F.inline("langs")).where(
        (F.col("share") >= MIN_SHARE) & (F.col("share") >= MIN_RATIO * F.col("top"))
    )
    rows = common.select("lang", "gram", "share").toPandas()  # at most languages / MIN_SHARE rows
    grams = rows["gram"].to_numpy(np.int64).view(np.uint64)
    number = rows["lang"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64)
    size = 1 << max(10, (8 * len(np.unique(grams))).bit_length())
    filter_ = LanguageFilter(names, np.zeros((size, -(-len(names) // 64)), np.uint64), np.zeros(0), np.ones(0))
    for place in filter_.places(grams):
        np.bitwise_or.at(filter_.slots, (place, number // 64), np.uint64(1) << (number % 64).astype(np.uint64))
    fill = [((filter_.slots[:, k // 64] >> np.uint64(k % 64)) & np.uint64(1)).mean() for k in range(len(names))]
    filter_.chance = np.array(fill) ** HASHES
    filter_.usual = np.maximum(np.bincount(number, rows["share"], len(names)), 1e-9)
    return filter_


def predict(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score) of each row; null texts and those without letters are ``und``."""
    shared = Shared(docs.sparkSession, languages)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                langs, scores = zip(*shared.value.decide([t or "" for t in part.column("text").to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                    names=["doc_id", "lang_pred", "score"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(apply, f"doc_id {kind}, lang_pred string, score double")


def is_held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of the landed documents, learned from two thirds of them."""
    docs = load(spark, data_dir, "documents")
    languages = build_filter(docs.where(~F.coalesce(is_held_out(docs["doc_id"]), F.lit(False))))
    return predict(docs, languages).select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
