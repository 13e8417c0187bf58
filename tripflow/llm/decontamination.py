"""Find and remove passages of benchmark items in training documents.

Items become word sequences in a generalised suffix automaton. Document words are
streamed through it while the length of the longest item passage ending at each word is
tracked, so one pass finds every shared passage of any item.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.sharing import Shared
from tripflow.sources.tables import load

WINDOW = 10
# Words of benchmark text in one automaton: about 400 MB in each Python worker.
AUTOMATON_WORDS = 400_000
# Letters a-z, digits and everything outside ASCII belong to words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of UTF-8 text; none for null."""
    return text.translate(_FOLD).split() if text else []


class PassageAutomaton:
    """Suffix automaton of item word sequences that knows which items hold a passage.

    A passage is ``window`` consecutive words of an item, or the whole of a shorter item.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.words: dict[bytes, int] = {}
        self.step: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, set[str]] = {}
        sequences = [
            (item, [self.words.setdefault(w, len(self.words)) for w in words])
            for item, words in items if words
        ]
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(s) for _, s in sequences)])
        self._place_items(sequences)

    def _extend(self, last: int, word: int) -> int:
        known = self.step[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        state = self._add(self.length[last] + 1, {})
        at = last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = state
            at = self.link[at]
        if at < 0:
            self.link[state] = 0
        else:
            target = self.step[at][word]
            exact = self.length[target] == self.length[at] + 1
            self.link[state] = target if exact else self._split(at, word, target)
        return state

    def _add(self, length: int, step: dict[int, int]) -> int:
        self.step.append(step)
        self.link.append(0)
        self.length.append(length)
        return len(self.step) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter passages of ``target`` a state of their own."""
        state = self._add(self.length[at] + 1, dict(self.step[target]))
        self.link[state], self.link[target] = self.link[target], state
        while at >= 0 and self.step[at].get(word) == target:
            self.step[at][word] = state
            at = self.link[at]
        return state

    def _place_items(self, sequences: list[tuple[str, list[int]]]) -> None:
        order = sorted(range(len(self.link)), key=self.length.__getitem__)
        # The state on each suffix path that holds the passage of exactly `window` words.
        self.full = [-1] * len(order)
        for s in order:
            if self.length[s] >= self.window:
                up = self.link[s]
                self.full[s] = self.full[up] if self.length[up] >= self.window else s
        for item, sequence in sequences:
            state = 0
            for word in sequence:
                state = self.step[state][word]
                if self.full[state] >= 0:
                    self.items.setdefault(self.full[state], set()).add(item)
            if len(sequence) < self.window:
                self.short.setdefault(state, set()).add(item)
        # The nearest state on each suffix path, itself included, that is a short item.
        self.ends = [-1] * len(order)
        for s in order[1:]:
            self.ends[s] = s if s in self.short else self.ends[self.link[s]]

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged word ranges covered by passages, and the ids of their items."""
        get = self.words.get
        ids = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]])))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= self.shortest:
                self._scan(ids[start:end].tolist(), start, spans, found)
        return merge(spans), found

    def _scan(self, ids: list[int], start: int, spans: list, found: set[str]) -> None:
        step, link, length, window = self.step, self.link, self.length, self.window
        state = matched = 0
        for i, word in enumerate(ids, start + 1):
            while state and word not in step[state]:
                state = link[state]
                matched = length[state]
            state = step[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched >= window:
                spans.append((i - window, i))
                found |= self.items[self.full[state]]
            if self.short and state:
                at = self.ends[state if matched == length[state] else link[state]]
                while at > 0:
                    spans.append((i - length[at], i))
                    found |= self.short[at]
                    at = self.ends[link[at]]


def merge(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _marker(automaton):
    """Adds one automaton's findings to the ranges and item ids of earlier ones."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton.value
        for batch in batches:
            n_words, hits, items = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for text, old, known in zip(texts, batch.column("hits"), batch.column("items")):
                words = words_of(text.as_py())
                spans, found = finder.find(words)
                flat = old.as_py()
                spans = merge([*spans, *zip(flat[::2], flat[1::2])])
                n_words.append(len(words))
                hits.append([edge for span in spans for edge in span])
                items.append(sorted(found.union(known.as_py())))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names[:-3]), pa.array(n_words, pa.int64()),
                 pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))],
                names=batch.schema.names,
            )

    return mark


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, shortest: int = 1) -> DataFrame:
    """The other columns of ``docs`` in a struct ``row``, its ``text``, and what it shares.

    ``docs`` needs a column ``text``; ``items`` needs ``item_id`` and ``text``. Added are
    ``n_words``, ``hits`` (word ranges as start, end, start, end, ...) and ``items`` (ids
    as text). Null and empty texts have no words. Items that share an id are one item;
    items without an id share the empty id, and those of fewer than ``shortest`` words are
    passed over. A benchmark of any size is cut into parts of
    about ``AUTOMATON_WORDS`` words, applied one after another to each document in place.
    """
    spark = docs.sparkSession
    rows = items.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Text of n bytes has at most n / 2 + 1 words.
    size = rows.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    parts = int(size // (2 * AUTOMATON_WORDS)) + 1
    out = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), "text",
        F.lit(0).cast("bigint").alias("n_words"), F.expr("cast(array() as array<int>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"),
    )
    for part in range(parts):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        passages = ((r.item_id, words_of(r.text.encode())) for r in own.toLocalIterator())
        automaton = PassageAutomaton((p for p in passages if len(p[1]) >= shortest), window)
        out = out.mapInArrow(_marker(Shared(spark, automaton)), out.schema)
    return out


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words, words inside benchmark passages, and a digest of the items."""
    found = find_passages(docs, items, window)
    n_hit = F.expr(
        "aggregate(hits, 0L, (n, edge) -> edge - n)"  # alternating sum of starts and ends
    )
    return found.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.col("items").alias("item_ids"), F.col("hits").alias("hit_ranges"),
    )


def cut_words(text: str, hits: list[int]) -> str:
    """``text`` without the words in the given ranges and the characters between them."""
    words = [m.span() for m in WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    at, kept = 0, []
    for first, end in zip(hits[::2], hits[1::2]):
        kept.append(text[at:words[first][0]])
        at = words[end - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                    max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages, and without documents that mostly consist of them.

    Passages of at least ``window`` words are cut out of ``text``; a document with more than
    ``max_coverage`` of its words inside passages goes as a whole. Shorter items are everyday
    words, so nothing is cut for them. Columns, their order and
    rows without a passage stay as they are, null and empty texts included.
    """
    found = find_passages(docs, items, window, shortest=window)
    covered = F.expr("aggregate(hits, 0L, (n, edge) -> edge - n)")
    kept = found.where(covered <= max_coverage * F.col("n_words"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                cut_words(text.as_py(), hits.as_py()) if len(hits) else text.as_py()
                for text, hits in zip(batch.column("text"), batch.column("hits"))
            ]
            yield batch.set_column(1, "text", pa.array(texts, batch.schema.field("text").type))

    clean = kept.mapInArrow(cut, kept.schema)
    return clean.select(*(
        F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns
    ))


def run_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, over the landed tables."""
    return contamination(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
