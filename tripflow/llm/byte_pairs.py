"""Byte-level BPE encoding and decoding by backtracking over longest matches.

Two neighbouring tokens stay apart if no merge across their border would have come before
the merges that made them. A split of a word is the one that BPE gives exactly if all its
neighbours stay apart, so it is found by trying longest tokens first, without merging.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.sharing import Shared
from tripflow.llm.word_cache import WordCache, blank_words
from tripflow.sources.tables import load

# Distinct words, and matches of the split pattern, whose ids one worker remembers: about 30 and 80 MB.
REMEMBERED = 150_000
REMEMBERED_MATCHES = 400_000
# Pairs of tokens that one worker remembers as staying apart or not, about 100 MB.
REMEMBERED_PAIRS = 1_000_000
# Documents encoded together.
_GROUP = 1000
IDS = np.dtype("<u4")


def characters(category: str) -> str:
    """The characters of a category such as ``\\p{L}``, as ranges for a regular expression.

    They are tiktoken's own, since libraries follow different versions of Unicode.
    """
    finder = tiktoken.Encoding(
        "characters", pat_str=category, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={}
    )
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    found = np.array([ord(c) for c in finder.decode(finder.encode_ordinary(every))])
    runs = np.split(found, np.flatnonzero(np.diff(found) > 1) + 1)
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


def split_pattern() -> re.Pattern:
    """Splits English contractions, letters, numbers, other signs and white space."""
    letters, numbers, spaces = characters(r"\p{L}"), characters(r"\p{N}"), characters(r"\s")
    return re.compile(
        f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{numbers}]+| ?[^{spaces}{letters}{numbers}]+"
        f"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


class BytePairs:
    """A vocabulary of byte strings ranked in the order in which they were merged."""

    def __init__(self, ranks: dict[bytes, int], pattern: re.Pattern):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        # Words that blanks part are looked up whole first, then split by the pattern.
        self.matches = WordCache(self._encode_matches, REMEMBERED_MATCHES)
        self.words = WordCache(lambda words: self.matches(list(map(pattern.findall, words))), REMEMBERED)
        self.apart: dict[tuple[int, int], bool] = {}
        # The two tokens that merge into a token (none for single bytes), and the reverse.
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.merges: dict[tuple[int, int], int] = {}
        # The automaton takes text, so each byte is the Latin-1 character of its number.
        self.automaton = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            halves = None
            if len(token) > 1:
                cuts = ((ranks.get(token[:i]), ranks.get(token[i:])) for i in range(1, len(token)))
                halves = next((c for c in cuts if c[0] in self.halves and c[1] in self.halves and self._stay(*c)), None)
                if halves is None:  # no merges lead to it, so it only stands for a whole word
                    continue
                self.merges[halves] = rank
            self.halves[rank] = halves
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        # The longest token that a token begins with.
        self.shorter = {
            rank: next((r for i in range(len(token) - 1, 0, -1) if (r := ranks.get(token[:i])) in self.halves), None)
            for rank, token in self.tokens.items()
        }

    def _stay(self, left: int, right: int) -> bool:
        """Undo the merges on both sides of the border, latest first, looking for one across it."""
        until = len(self.tokens) + max(left, right)
        while True:
            if self.merges.get((left, right), until) < until:
                return False
            a, b = self.halves[left], self.halves[right]
            if a is None and b is None:
                return True
            if b is None or (a is not None and left > right):
                until, left = left, a[1]
            else:  # of equal merges the left one comes first, so one across the border would too
                until, right = right + 1, b[0]

    def stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens are what BPE makes of their joined bytes."""
        known = self.apart.get(pair)
        if known is None:
            if len(self.apart) >= REMEMBERED_PAIRS:
                self.apart.clear()
            known = self.apart[pair] = self._stay(*pair)
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        whole = self.ranks.get(word)
        if whole is not None:
            return [whole]
        text = word.decode("latin-1")
        ids = [token for _, token in self.automaton.iter_long(text)]
        for i, pair in enumerate(pairwise(ids), 1):
            if not (self.apart.get(pair) or self.stay_apart(pair)):
                return self._backtrack(text, ids[:i], ids[i])
        return ids

    def _backtrack(self, text: str, ids: list[int], token: int) -> list[int]:
        """Complete ``ids``, which ``token`` may not follow.

        Tries the longest token at each place, then shorter ones, then steps back. Only one
        split leads to a place, so a place that led nowhere is never tried again and the time
        is linear in the length of ``text``.
        """
        sizes, shorter, apart, matches = self.sizes, self.shorter, self.apart, self.automaton.iter_long
        at = sum(map(sizes.__getitem__, ids))
        dead = set()
        while True:
            end = at + sizes[token]
            if end not in dead and (not ids or apart.get(pair := (ids[-1], token)) or self.stay_apart(pair)):
                ids.append(token)
                if end == len(text):
                    return ids
                at = end
                token = next(matches(text, at))[1]
                continue
            while (less := shorter[token]) is None:
                dead.add(at)
                token = ids.pop()
                at -= sizes[token]
            token = less

    def _encode_matches(self, matches: list[str]) -> Iterator[bytes]:
        for match in matches:
            ids = self.encode_word(match.encode())
            yield struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return self.words([blank_words(text) for text in texts])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, IDS).tolist()))


def load_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a base64 token and its rank in each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encode(docs: DataFrame, model: Shared) -> DataFrame:
    """(doc_id, n_tokens, ids) of each row of ``docs``, a null text being empty.

    ``ids`` packs the token ids as little-endian unsigned 32-bit integers. ``model`` shares a
    ``BytePairs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                group = batch.slice(at, _GROUP)
                ids = model.value.encode(group.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([
                    group.column("doc_id"), pa.array([len(i) // IDS.itemsize for i in ids], pa.int64()), pa.array(ids, pa.binary())
                ], names=["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, model: Shared) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for as ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = pa.array(map(model.value.decode, batch.column("ids").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, "decoded"])

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{columns}, decoded binary")


def run_byte_pairs(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the landed documents' token ids and of the bytes decoded from them."""
    ranks = load_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = Shared(spark, BytePairs(ranks, split_pattern()))
    return decode(encode(load(spark, data_dir, "documents"), model), model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
