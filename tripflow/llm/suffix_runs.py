"""Find and remove byte passages that stand more than once in a collection of texts.

A string of ``LENGTH`` bytes is repeated if another suffix shares its first ``LENGTH`` bytes.
Sorting every suffix would multiply the data, so each string is represented by an anchor: the
place inside it whose next bytes hash lowest, which is the same place in every copy. Anchors
whose context occurs once are ruled out by counting. The suffixes at the others are sorted
in each task, exchanged by ranges as front-coded runs, and merged by a loser tree that keeps
the common prefix of each candidate with the last output and never compares it again. The
common prefixes it leaves behind, with those of the text before each anchor, tell exactly
which strings around an anchor are repeated.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.sharing import Shared
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

LENGTH = 200
CONTEXT = 50
# Anchors of a context found more often than this are sorted string by string, so that equal
# strings meet in one row of a run and others spread over the ranges.
CROWD = 20_000
# Text bytes for each range of the exchange.
RANGE_BYTES = 32 << 20
# Ranges with borders of their own. Where more are needed, each is divided by a hash of the
# context, so the borders and their sample stay this small however long the texts are.
MOST_BORDERS = 1024
# Text bytes looked at together.
_GROUP_BYTES = 8 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 24) - 1)


def groups_of(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about ``_GROUP_BYTES`` each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _GROUP_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def anchors_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``LENGTH``-byte strings of a text: place, and first and last string start."""
    n = len(text) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none
    width = LENGTH - CONTEXT + 1
    parts = []
    block = 1 << 22
    for base in range(0, n, block):  # places inside a block fit beside the hash
        count = min(block, n - base)
        data = text[base : base + count + LENGTH - 1 + 8].ljust(count + LENGTH + 7, b"\0")
        size = count + width - 1
        value = np.empty(-(-size // 8) * 8, np.uint64)
        for shift in range(8):
            row = np.frombuffer(data, "<u8", min(len(value) // 8, (len(data) - shift) // 8), shift)
            value[shift::8][: len(row)] = row
        value = value[:size] * _MIX
        value ^= value >> np.uint64(29)
        value = (value * _MIX & ~_PLACE) | np.arange(size, dtype=np.uint64)
        rows = -(-size // width)
        grid = np.full(rows * width, np.uint64(2**64 - 1))
        grid[:size] = value
        grid = grid.reshape(rows, width)
        ahead = np.minimum.accumulate(grid, axis=1).ravel()
        behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
        parts.append((least & _PLACE).astype(np.int64) + base)
    place = np.concatenate(parts)
    cuts = np.flatnonzero(np.diff(place)) + 1
    first = np.concatenate([[0], cuts])
    return place[first], first, np.concatenate([cuts, [n]]) - 1


def _anchor_rows(sampled: int | None = None):
    """(context hash, document, anchor packed with its range), or sampled contexts alone."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            for start, end in groups_of(texts):
                hashes, packed, counts, contexts = [], [], [], []
                for text in texts[start:end]:
                    at, first, last = anchors_of(text)
                    own = [digest(text[p : p + CONTEXT]) for p in at.tolist()]
                    if sampled:
                        contexts += [
                            text[p : p + CONTEXT] for p, h in zip(at.tolist(), own) if h % sampled == 0
                        ]
                    hashes += own
                    packed.append((at << 16) | (at - first) << 8 | (at - last))
                    counts.append(len(at))
                if sampled:
                    yield pa.RecordBatch.from_arrays([pa.array(contexts, pa.binary())], names=["context"])
                    continue
                owner = np.repeat(np.arange(start, end), counts)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.array(hashes, np.uint64).view(np.int64)), batch.column("doc_id").take(pa.array(owner)),
                    batch.column("key").take(pa.array(owner)), pa.array(np.concatenate(packed)),
                ], names=["context", "doc_id", "key", "anchor"])

    return rows


def common_prefixes(strings: list[bytes], width: int) -> np.ndarray:
    """Length of the common prefix of each string with the one before it."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    out = np.zeros(len(strings), np.int64)
    for at in range(1, len(strings), 1 << 16):
        part = strings[at - 1 : at + (1 << 16)]
        grid = np.frombuffer(b"".join(s.ljust(width + 1, b"\0") for s in part), np.uint8).reshape(-1, width + 1)
        differ = grid[1:] != grid[:-1]
        differ[:, width] = True
        out[at : at + len(part) - 1] = differ.argmax(axis=1)
    out[1:] = np.minimum(out[1:], np.minimum(sizes[1:], sizes[:-1]))
    return out


def front_code(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Sorted strings as lengths of common prefixes, lengths of the rest, and the rest."""
    shared = common_prefixes(strings, LENGTH + 1)
    tails = [s[k:] for s, k in zip(strings, shared.tolist())]
    return shared.astype("<u2").tobytes(), np.array(list(map(len, tails)), "<u2").tobytes(), b"".join(tails)


def decode_run(shared: bytes, sizes: bytes, tails: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a front-coded run with their common prefix with the one before."""
    last, at = b"", 0
    for k, size in zip(np.frombuffer(shared, "<u2").tolist(), np.frombuffer(sizes, "<u2").tolist()):
        last = last[:k] + tails[at : at + size]
        at += size
        yield last, k


def _extend(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    end = min(len(a), len(b))
    while known < end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return min(known, end)


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: (run, string, common prefix with the string before it).

    Each inner node of the tree holds the run that lost there. Its common prefix with the
    last output is known, so of two candidates the one that shares more with the last output
    comes first, and only equal ones are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[bytes | None] = [None] * size
    shares = [0] * size
    for i, run in enumerate(runs):
        heads[i] = next(run, (None, 0))[0]

    def first_of(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows its common prefix with the winner."""
        x, y = heads[a], heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        k = _extend(x, y, shares[a])
        a_first = k == len(x) if k in (len(x), len(y)) else x[k] < y[k]
        if k == len(x) == len(y):
            a_first = a < b
        winner, loser = (a, b) if a_first else (b, a)
        shares[loser] = k
        return winner, loser

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = first_of(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while heads[top] is not None:
        yield top, heads[top], shares[top]
        heads[top], shares[top] = next(runs[top], (None, 0))
        node = (top + size) >> 1
        while node:
            top, losers[node] = first_of(top, losers[node])
            node >>= 1


_ITEM = np.dtype([("row", "<i4"), ("at", "<i8"), ("low", "u1"), ("high", "u1"), ("left", "<u2")])
_RUN = ("part int, shared binary, sizes binary, tails binary, items binary, lefts binary, "
        "doc_ids array<{id}>, keys array<int>")


def _make_runs(borders, pieces: int, kind: pa.DataType):
    """Sorted runs of the suffixes at repeated anchors, one for each piece of each range."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        limits = borders.value
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            plain, crowded = batch.column("plain"), batch.column("crowded")
            for start, end in groups_of(texts):
                # Strings to sort: (range, text from the anchor, text before it backwards,
                # document, anchor, fewest and most bytes before the anchor).
                found: dict[tuple, list] = {}
                for column, crowd in ((plain, False), (crowded, True)):
                    for row in range(start, end):
                        text = texts[row]
                        for packed in column[row].as_py() or ():
                            at, high, low = packed >> 16, packed >> 8 & 255, packed & 255
                            item = (
                                text[at : at + LENGTH - low], text[at - high : at][::-1], low, high, crowd
                            )
                            found.setdefault(item, []).append((row, at))
                items, done = [], []
                for (right, left, low, high, crowd), places in found.items():
                    row, at = places[0]
                    if len(places) > 1:  # copies within the run settle all strings here
                        done += [(r, p - high, p - low + LENGTH) for r, p in places]
                    if not crowd:
                        items.append((b"\0" + right, left, row, at, low, high))
                        continue
                    around = left[::-1] + right
                    for k in range(low, high + 1):
                        string = around[high - k : high - k + LENGTH]
                        items.append((b"\1" + string, b"", row, at - k, 0, 0))
                yield from _runs(sorted(items), done, limits, pieces, batch, kind)

    return make


def _runs(items: list[tuple], done: list[tuple], limits: list[bytes], pieces: int, batch: pa.RecordBatch, kind):
    """Cut sorted items at the range borders; settled spans ride along as items without text."""
    by_part: dict[int, list] = {}
    last = None
    for item in items:
        string = item[0]
        if string[0] == 1 and last is not None and last[0] == string:
            # The same string again: both places are settled, one of them goes on.
            done += [(r, p, p + LENGTH) for r, p in (last[2:4], item[2:4])]
            continue
        last = item
        key = string[: CONTEXT + 1] if string[0] == 0 else string
        piece = xxhash.xxh3_64_intdigest(key) % pieces
        by_part.setdefault(bisect_right(limits, key) * pieces + piece, []).append(item)
    for part, own in by_part.items():
        table = np.array([(row, at, low, high, len(left)) for _, left, row, at, low, high in own], _ITEM)
        yield _run_row(part, front_code([i[0] for i in own]), table, b"".join(i[1] for i in own), batch, kind)
    if done:
        merged = merge_spans(np.array(sorted(set(done)), np.int64))
        table = np.zeros(2 * len(merged), _ITEM)
        table["row"] = np.repeat(merged[:, 0], 2)
        table["at"] = merged[:, 1:].ravel()
        part = int(merged[:, 1].sum() % ((len(limits) + 1) * pieces))
        yield _run_row(part, (b"", b"", b""), table, b"", batch, kind)


def _run_row(part: int, coded: tuple, table: np.ndarray, lefts: bytes, batch: pa.RecordBatch, kind):
    rows, table["row"] = np.unique(table["row"], return_inverse=True)
    doc_ids, keys = (batch.column(c).take(pa.array(rows)).to_pylist() for c in ("doc_id", "key"))
    columns = [pa.array([part], pa.int32()), *(pa.array([c], pa.binary()) for c in coded),
               pa.array([table.tobytes()], pa.binary()), pa.array([lefts], pa.binary()),
               pa.array([doc_ids], pa.list_(kind)), pa.array([keys], pa.list_(pa.int32()))]
    names = ["part", "shared", "sizes", "tails", "items", "lefts", "doc_ids", "keys"]
    return pa.RecordBatch.from_arrays(columns, names=names)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Rows (owner, start, end), sorted, with overlapping and touching ones of an owner joined."""
    if not len(spans):
        return spans.reshape(0, 3)
    wide = np.int64(1) << 40
    reach = np.maximum.accumulate(spans[:, 2] + spans[:, 0] * wide)
    new = np.concatenate([[True], spans[1:, 1] + spans[1:, 0] * wide > reach[:-1]])
    starts = np.flatnonzero(new)
    ends = np.concatenate([starts[1:], [len(spans)]]) - 1
    return np.column_stack([spans[starts, 0], spans[starts, 1], reach[ends] - spans[starts, 0] * wide])


def repeated(shared: np.ndarray, lefts: list[bytes], low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which strings around which anchors (anchors x bytes before) stand at another anchor too.

    ``shared`` has common prefixes in the order of the text from the anchors on, one longer
    than the text because of the leading sort byte.
    """
    n = len(lefts)
    order = sorted(range(n), key=lefts.__getitem__)
    before = common_prefixes([lefts[i] for i in order], LENGTH)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    out = np.zeros((n, int(high.max(initial=0)) + 1), bool)
    for k in range(out.shape[1]):
        own = np.flatnonzero((low <= k) & (k <= high))
        if len(own) < 2:
            continue
        right = np.cumsum(shared - 1 < LENGTH - k)[own]
        left = np.cumsum(before < k)[rank[own]]
        group = right * np.int64(n + 1) + left
        by_group = np.argsort(group, kind="stable")
        same = np.diff(group[by_group]) == 0
        out[own[by_group[1:][same]], k] = True
        out[own[by_group[:-1][same]], k] = True
    return out


def _merge_range(kind: pa.DataType):
    """Spans of repeated bytes found by merging one range's runs."""

    def merge(table: pa.Table) -> pa.Table:
        doc_ids, keys, spans, runs, owners = [], [], [], [], []
        for run in table.to_pylist():
            items = np.frombuffer(run["items"], _ITEM)
            offset = len(doc_ids)
            doc_ids += run["doc_ids"]
            keys += run["keys"]
            if not run["shared"]:
                spans.append(np.column_stack([items["row"][::2].astype(np.int64) + offset,
                                              items["at"].reshape(-1, 2)]))
                continue
            cuts = np.cumsum(items["left"], dtype=np.int64)
            lefts = [run["lefts"][a:b] for a, b in zip((cuts - items["left"]).tolist(), cuts.tolist())]
            runs.append(decode_run(run["shared"], run["sizes"], run["tails"]))
            owners.append((items, offset, lefts))
        if runs:
            taken = [0] * len(runs)
            order, shared = [], []
            for run, _, k in merge_runs(runs):
                order.append((run, taken[run]))
                taken[run] += 1
                shared.append(k)
            base = np.cumsum([0, *(len(o[0]) for o in owners)])
            flat = np.array([base[r] + i for r, i in order])
            items = np.concatenate([o[0] for o in owners])[flat]
            row = np.concatenate([o[0]["row"].astype(np.int64) + o[1] for o in owners])[flat]
            lefts = [owners[r][2][i] for r, i in order]
            found = repeated(np.array(shared), lefts, items["low"], items["high"])
            edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            first, last = np.argwhere(edges == 1), np.argwhere(edges == -1)
            at = items["at"][first[:, 0]]
            spans.append(np.column_stack([row[first[:, 0]], at - last[:, 1] + 1, at - first[:, 1] + LENGTH]))
        merged = np.concatenate([np.zeros((0, 3), np.int64), *spans])
        merged = merge_spans(merged[np.lexsort(merged.T[::-1])])
        owner = merged[:, 0].tolist()
        return pa.table({
            "doc_id": pa.array([doc_ids[i] for i in owner], kind), "key": pa.array([keys[i] for i in owner], pa.int32()),
            "start": pa.array(merged[:, 1]), "end": pa.array(merged[:, 2]),
        })

    return merge


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, key, spans) of the documents that hold repeated strings.

    ``docs`` has doc_id, key (a hash of the text, to tell rows of one id apart), text and row.
    ``row`` is carried along unused: whoever joins the spans to ``docs`` then finds the texts
    already dealt out by id.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    arrow = pa.string() if kind == "string" else pa.int64() if kind == "bigint" else pa.int32()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    needed = int(size // RANGE_BYTES) + 1
    ranges = min(needed, MOST_BORDERS)
    # About 50 anchors for each border; 2 / (LENGTH - CONTEXT + 2) of the places are anchors.
    rate = max(1, int(size / ((LENGTH - CONTEXT) / 2) / (50 * ranges)))
    texts = docs.select("doc_id", "key", "text")
    sample = texts.mapInArrow(_anchor_rows(rate), "context binary").distinct().toPandas()["context"]
    sample = sorted(bytes(c) for c in sample)
    step = len(sample) / ranges
    borders = [sample[int(i * step)] for i in range(1, ranges)] if sample else []
    borders = [*(b"\0" + b for b in borders), b"\1", *(b"\1" + b for b in borders)]

    anchors = texts.mapInArrow(_anchor_rows(), f"context bigint, doc_id {kind}, key int, anchor bigint")
    # Stored, so that the join can split the rows of a very common context.
    often = cut_lineage(anchors.groupBy("context").count().where("count > 1"), "repeats")
    places = anchors.join(often, "context").groupBy("doc_id", "key").agg(
        F.collect_set(F.when(F.col("count") <= CROWD, F.col("anchor"))).alias("plain"),
        F.collect_set(F.when(F.col("count") > CROWD, F.col("anchor"))).alias("crowded"),
    )  # at most the anchors of one text
    held = places.withColumnsRenamed({"doc_id": "held_id", "key": "held_key"})
    rows = docs.join(held, docs["doc_id"].eqNullSafe(held["held_id"]) & (docs["key"] == held["held_key"]))
    runs = rows.select(*docs.columns, "plain", "crowded").mapInArrow(
        _make_runs(Shared(spark, borders), -(-needed // ranges), arrow), _RUN.format(id=kind)
    )
    spans = runs.groupBy("part").applyInArrow(
        _merge_range(arrow), f"doc_id {kind}, key int, start bigint, end bigint"
    )
    return spans.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _with_spans(docs: DataFrame) -> DataFrame:
    """The other columns of ``docs`` in a struct ``row``, text, and the text's repeated spans."""
    rows = docs.select(
        F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("row"), "text",
        docs["doc_id"].alias("doc_id"), F.hash("text").alias("key"),
    )
    spans = repeated_spans(rows).withColumnsRenamed(
        {"doc_id": "found_id", "key": "found_key"}
    )
    match = rows["doc_id"].eqNullSafe(spans["found_id"]) & (rows["key"] == spans["found_key"])
    return rows.join(spans, match, "left").select("row", "text", "spans")


def cut_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text, and how many separate spans were cut."""
    table = np.array([(0, a, b) for a, b in sorted(spans)], np.int64).reshape(-1, 3)
    at, kept = 0, []
    merged = merge_spans(table)[:, 1:].tolist()
    for start, end in merged:
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]]), len(merged)


def _pairs(spans: pa.Scalar) -> list[tuple[int, int]]:
    return [(s["start"], s["end"]) for s in spans.as_py() or ()]


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, what removing all repeated strings leaves of its text's bytes.

    A null text is empty. Each row is a document of its own, so rows that repeat a doc_id and
    its text lose all of it, as any two documents with the same long text do.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
                text = text.as_py() or b""
                kept, n_spans = cut_spans(text, _pairs(spans))
                out.append((len(text), len(text) - len(kept), n_spans, hashlib.sha256(kept).hexdigest()))
            numbers = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers[:3]), pa.array(numbers[3], pa.string())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _with_spans(docs.select("doc_id", "text")).withColumn("doc_id", F.col("row.doc_id")).mapInArrow(
        report, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; rows of which nothing is left go.

    All other columns and rows, null and empty texts included, stay as they are. A character
    of which a part is cut goes as a whole.
    """
    found = _with_spans(docs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                cut_spans(t.as_py().encode(), _pairs(s))[0].decode(errors="ignore") if s.is_valid else t.as_py()
                for t, s in zip(batch.column("text"), batch.column("spans"))
            ]
            yield batch.set_column(1, "text", pa.array(texts, batch.schema.field("text").type))

    clean = found.mapInArrow(cut, found.schema).where("spans is null or trim(text) != ''")
    return clean.select(*(
        F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns
    ))


def run_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the landed documents."""
    return repeat_report(load(spark, data_dir, "documents").select("doc_id", "text"))
