"""Word pieces of text: the best-scoring split by Viterbi search over a double-array trie.

Blanks become the marker U+2581 and every text starts with one, as SentencePiece does.
Characters without a piece are spelled in byte pieces, so decoding always gives the text
back. A marker that stands in the text itself is spelled in bytes too.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tripflow.llm.sharing import Shared
from tripflow.llm.word_cache import WordCache
from tripflow.sources.tables import load

MARKER = "▁"
_MARK = MARKER.encode()
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
# A piece never crosses from a visible character to a blank, so words are split on their own.
# A marker that stands in the text is a word of its own.
_WORD = re.compile(rb"\xe2\x96\x81| *(?:(?!\xe2\x96\x81)[^ ])+| +")
# Distinct words whose pieces one worker remembers, about 30 MB.
REMEMBERED = 150_000
# Texts whose words are held together.
_GROUP = 250
# A byte costs more than any piece, so bytes are used only where no piece fits.
BYTE_COST = 100.0


@dataclass
class PieceModel:
    """A double-array trie over UTF-8 pieces: the child of s by byte c is base[s] + c if check agrees."""

    base: list[int]
    check: list[int]
    piece: list[int]
    scores: list[float]
    pieces: list[bytes]
    byte_ids: list[int]


def build_model(pieces: list[str], scores: list[float]) -> PieceModel:
    """Place ``pieces`` in a double array. Scores are log probabilities, higher is likelier."""
    byte_ids = [-1] * 256
    root: dict = {}
    for i, piece in enumerate(pieces):
        if match := _BYTE_PIECE.fullmatch(piece):
            byte_ids[int(match[1], 16)] = i
        elif piece and scores[i] > -math.inf:
            if MARKER in piece.lstrip(MARKER):
                raise ValueError(f"piece {piece!r} holds a blank after a visible character")
            node = root
            for byte in piece.encode():
                node = node.setdefault(byte, {})
            node[-1] = i
    if -1 in byte_ids:
        raise ValueError("the vocabulary lacks byte pieces")
    base, check, piece_at = [0], [-1], [-1]
    free = top = 257  # below it, a gap may suit no byte
    waiting = [(0, root)]
    for state, node in waiting:
        piece_at[state] = node.get(-1, -1)
        children = sorted(c for c in node if c >= 0)
        if not children:
            continue
        while free < len(check) and check[free] != -2:
            free += 1
        # Single children fill old gaps; larger families only look near the end.
        start = max(1, (free if len(children) == 1 else max(free, top - 256)) - children[0])
        while any(start + c < len(check) and check[start + c] != -2 for c in children):
            start += 1
        grow = start + 256 - len(check)
        if grow > 0:
            base += [0] * grow
            check += [-2] * grow
            piece_at += [-1] * grow
        base[state] = start
        top = max(top, start + children[-1])
        for c in children:
            check[start + c] = state
            waiting.append((start + c, node[c]))
    # Every state may be asked for any byte.
    check += [-2] * 256
    return PieceModel(base, check, piece_at, scores, [p.encode() for p in pieces], byte_ids)


def load_model(path: str) -> PieceModel:
    """Pieces and log scores of a SentencePiece file.

    A merge-ordered vocabulary scores pieces by minus their rank; its log probabilities are
    taken from the rank by Zipf's law. Control and unknown pieces never match text.
    """
    file = SentencePieceProcessor(model_file=path)
    ids = range(file.get_piece_size())
    scores = [file.get_score(i) for i in ids]
    normal = [not (file.is_control(i) or file.is_unknown(i) or file.is_unused(i) or file.is_byte(i)) for i in ids]
    ranked = all(s == int(s) for s, n in zip(scores, normal) if n)
    logs = [-math.log(2.0 - min(s, 0.0)) if ranked else s for s in scores]
    # Pieces that only the user's list defines carry no rank; they match like the last one.
    floor = -math.log(2.0 + len(scores))
    return build_model(
        [file.id_to_piece(i) for i in ids],
        [(max(s, floor) if ranked else s) if n else -math.inf for s, n in zip(logs, normal)],
    )


def best_pieces(model: PieceModel, word: bytes) -> list[int]:
    """Ids of the highest-scoring split of ``word``; among equals, the one of longer last pieces."""
    base, check, piece, scores = model.base, model.check, model.piece, model.scores
    n = len(word)
    best = [-math.inf] * (n + 1)
    best[0] = 0.0
    back: list[tuple[int, int]] = [(0, 0)] * (n + 1)
    for start in range(n):
        here = best[start]
        spelled = here - BYTE_COST
        if spelled > best[start + 1]:
            best[start + 1] = spelled
            back[start + 1] = (start, model.byte_ids[word[start]])
        state = 0
        for end in range(start, n):
            after = base[state] + word[end]
            if not base[state] or check[after] != state:
                break
            state = after
            found = piece[state]
            if found >= 0 and here + scores[found] > best[end + 1]:
                best[end + 1] = here + scores[found]
                back[end + 1] = (start, found)
    ids = []
    while n:
        n, found = back[n]
        ids.append(found)
    return ids[::-1]


class PieceEncoder:
    """Encodes and decodes texts; words seen before are looked up."""

    def __init__(self, model: PieceModel):
        self.model = model
        # A marker in the text is no blank: it goes through as bytes.
        self.literal = np.array([model.byte_ids[b] for b in _MARK], "<i4").tobytes()
        single = {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        self.spelled = [single.get(i, p.replace(_MARK, b" ")) for i, p in enumerate(model.pieces)]
        self.cache = WordCache(self._encode, REMEMBERED)

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        return (
            self.literal if w == _MARK else
            np.array(best_pieces(self.model, w.replace(b" ", _MARK)), "<i4").tobytes() for w in words
        )

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Piece ids of each UTF-8 text; an empty text has none."""
        split = []
        for text in texts:
            if not text:
                split.append([])
            elif b"  " in text or text.endswith(b" ") or text.startswith(b" ") or _MARK in text:
                split.append(_WORD.findall(b" " + text))
            else:
                split.append([b" " + word for word in text.split(b" ")])
        return [np.frombuffer(ids, "<i4") for ids in self.cache(split)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that was encoded."""
        return b"".join(map(self.spelled.__getitem__, ids.tolist()))[1:]


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, pieces, n_pieces, n_bytes, restored) of each row of ``docs``.

    ``pieces`` are the ids, ``restored`` tells whether decoding them gives the text back. A
    null text has null ids and is restored; an empty one has none. Rows are independent.
    """
    shared = Shared(docs.sparkSession, PieceEncoder(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP):
                part = batch.slice(at, _GROUP)
                texts = part.column("text").cast(pa.binary()).to_pylist()
                ids = encoder.encode([t or b"" for t in texts])
                restored = [encoder.decode(i) == (t or b"") for t, i in zip(texts, ids)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array([i if t is not None else None for t, i in zip(texts, ids)], pa.list_(pa.int32())),
                    pa.array(list(map(len, ids)), pa.int64()),
                    pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(restored, pa.bool_()),
                ], names=["doc_id", "pieces", "n_pieces", "n_bytes", "restored"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, pieces array<int>, n_pieces bigint, n_bytes bigint, restored boolean"
    )


def run_encode_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of the landed documents, each checked by decoding."""
    model = load_model(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_pieces(load(spark, data_dir, "documents"), model)
