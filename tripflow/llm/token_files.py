"""Token ids in Arrow files of equal-length sequences, for random access without copying.

A file holds record batches of fixed-size lists: ``input_ids``, ``mask`` (false for the
padding of the last sequence) and ``ends`` (doc_id and place of each end id in the row).
Documents follow each other in ascending doc_id order, within and across files.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm.sharing import Shared
from tripflow.session import run_dir
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

SEQUENCE = 2048
BATCH_SEQUENCES = 256
END_ID = 0
# Distinct words whose ids one worker remembers, about 40 MB.
REMEMBERED = 1_000_000
# Longer words are encoded anew each time, so the memory for words is bounded in bytes too.
LONGEST = 64
# Distinct words that go to the tokenizer as one text.
_JOINED = 64
_BLANK = 0x20


def _cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between byte ``offsets`` as an Arrow array, without copying."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64, copy=False)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets from zero, bytes) of a large binary array."""
    if not len(values):
        return np.zeros(1, np.int64), np.empty(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]


def _word_opens(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a visible character follows the blank at each place ``at`` of UTF-8 text.

    Byte-level tokenizers always open a new word at such a blank. The few other characters
    that share their first two bytes with a wide space do not count as visible.
    """
    first, second = (data[np.minimum(at + n, len(data) - 1)] for n in (1, 2))
    space = (first <= _BLANK) | (first == 0xC2) & ((second == 0x85) | (second == 0xA0))
    space |= (first == 0xE1) & (second == 0x9A) | (first == 0xE2) & ((second == 0x80) | (second == 0x81))
    space |= (first == 0xE3) & (second == 0x80)
    return (data[at] == _BLANK) & (at + 1 < len(data)) & ~space


class WordEncoder:
    """Encodes text word by word with a byte-level BPE, so repeated words are encoded once.

    The first REMEMBERED distinct words stay known, which are nearly all the frequent ones.
    Inside a broadcast value they last as long as the Python worker, over all tasks it runs.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u4" if max(vocab.values(), default=0) >= 1 << 16 else "<u2")
        # Each character of a token stands for a byte, except in added tokens.
        self.n_bytes = np.zeros(max(vocab.values(), default=0) + 1, np.int64)
        for token, i in vocab.items():
            self.n_bytes[i] = len(token)
        for i, token in self.tokenizer.get_added_tokens_decoder().items():
            self.n_bytes[i] = len(token.content.encode())
        self.words = self.codes = pa.array([], pa.large_binary())

    def _encode(self, words: pa.Array, joined: int = _JOINED) -> pa.Array:
        """The ids of each word, as bytes of ``dtype``; up to ``joined`` words make one text."""
        if not len(words):
            return words
        ends, data = _bytes_of(words)
        opens = np.arange(len(words)) % joined == 0
        # Any other word could merge with the one before it.
        follows = np.diff(ends) > 1
        follows[follows] = _word_opens(data, ends[:-1][follows])
        texts = _cut(data, np.append(ends[:-1][opens | ~follows], ends[-1])).cast(pa.large_string()).to_pylist()
        found = [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        if joined == 1:
            return _cut(ids, np.cumsum([0, *map(len, found)]) * self.dtype.itemsize)
        reached = np.cumsum(np.append(0, self.n_bytes[ids]))
        if self.tokenizer.normalizer or reached[-1] != len(data):  # ids do not tell which bytes they stand for
            return self._encode(words, 1)
        return _cut(ids, (np.searchsorted(reached, ends, side="right") - 1) * self.dtype.itemsize)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, as bytes of ``dtype``; null is empty."""
        ends, data = _bytes_of(texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary()))
        blanks = np.flatnonzero(data == _BLANK)
        opens = np.zeros(len(data) + 1, bool)
        opens[blanks[_word_opens(data, blanks)]] = True
        opens[ends[1:] - 1] = False  # what follows there is another text
        opens[ends] = True
        cuts = np.flatnonzero(opens)
        words = _cut(data, cuts).dictionary_encode()
        distinct = words.dictionary

        known = pc.index_in(distinct, value_set=self.words)
        new = distinct.filter(known.is_null())
        codes = pa.concat_arrays([self.codes, self._encode(new)])
        places = np.array(known.fill_null(0))
        places[np.array(known.is_null())] = np.arange(len(self.codes), len(codes))
        out, ids = _bytes_of(codes.take(pa.array(places[words.indices.to_numpy()])))

        room = REMEMBERED - len(self.words)
        if room > 0:
            short = pc.less_equal(pc.binary_length(new), LONGEST)
            self.words = pa.concat_arrays([self.words, new.filter(short)[:room]])
            self.codes = pa.concat_arrays([self.codes, codes[len(self.codes) :].filter(short)[:room]])
        bounds = out[np.searchsorted(cuts, ends)].tolist()
        return (ids[start:end].tobytes() for start, end in pairwise(bounds))


def schema_of(dtype: np.dtype, sequence: int) -> pa.Schema:
    end = pa.struct([("doc_id", pa.int64()), ("at", pa.int32())])
    return pa.schema([
        ("input_ids", pa.list_(pa.from_numpy_dtype(dtype), sequence)),
        ("mask", pa.list_(pa.bool_(), sequence)),
        ("ends", pa.list_(end)),
    ])


def pack(docs: Iterable[tuple[int | None, bytes]], dtype: np.dtype, sequence: int) -> Iterator[pa.RecordBatch]:
    """Record batches of full sequences from (doc_id, encoded ids); only the last is padded."""
    schema = schema_of(dtype, sequence)
    size = dtype.itemsize
    full = BATCH_SEQUENCES * sequence * size
    held, ends = bytearray(), []

    def batch(data: bytes, own: list[tuple[int | None, int]]) -> pa.RecordBatch:
        n = len(data) // size
        rows = -(-n // sequence)
        ids = np.zeros(rows * sequence, dtype)
        ids[:n] = np.frombuffer(data, dtype)
        by_row: list[list[dict]] = [[] for _ in range(rows)]
        for doc_id, at in own:
            by_row[at // sequence].append({"doc_id": doc_id, "at": at % sequence})
        return pa.RecordBatch.from_arrays([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), sequence),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(ids)) < n), sequence),
            pa.array(by_row, schema.field("ends").type),
        ], schema=schema)

    for doc_id, ids in docs:
        held += ids
        ends.append((doc_id, len(held) // size - 1))
        while len(held) >= full:
            limit = full // size
            yield batch(bytes(held[:full]), [e for e in ends if e[1] < limit])
            ends = [(d, at - limit) for d, at in ends if at >= limit]
            del held[:full]
    if held:
        yield batch(bytes(held), ends)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, sequence: int = SEQUENCE,
                      end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` into Arrow files below ``folder``; returns (part, path, n_tokens).

    ``tokenizer`` is the tokenizer's JSON text. Null and empty texts are just an end id; rows
    that repeat a doc_id follow each other, null ids come first. Each attempt of a task
    writes a file of its own, and the list names those of the attempts that succeeded.
    """
    shared = Shared(docs.sparkSession, WordEncoder(tokenizer))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        end = np.array([end_id], encoder.dtype).tobytes()
        part = None

        def encoded():
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch.column("part")[0].as_py()
                    for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                        yield doc_id, ids + end

        packed = pack(encoded(), encoder.dtype, sequence)
        first = next(packed, None)
        if first is None:
            return
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}.arrow"
        n_tokens = 0
        with store.open_output_stream(f"{root}/{name}") as sink, pa.ipc.new_file(sink, first.schema) as out:
            for batch in (b for group in ([first], packed) for b in group):
                out.write_batch(batch)
                n_tokens += batch.column("mask").flatten().true_count
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([f"{folder}/{name}"]), pa.array([n_tokens], pa.int64())],
            names=["part", "path", "n_tokens"],
        )

    ordered = (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .select(F.spark_partition_id().alias("part"), "doc_id", "text")
    )
    written = ordered.mapInArrow(write, "part int, path string, n_tokens bigint")
    return cut_lineage(written, "token_files")


def open_tokens(path: str) -> pa.ipc.RecordBatchFileReader:
    """Open a token file; a local one is mapped into memory, so its lists are never copied."""
    store, name = pyarrow.fs.FileSystem.from_uri(path)
    local = isinstance(store, pyarrow.fs.LocalFileSystem)
    return pa.ipc.open_file(pa.memory_map(name) if local else store.open_input_file(name))


def read_documents(path: str) -> Iterator[tuple[int | None, np.ndarray]]:
    """(doc_id, ids with the end id) of each document of a token file, in file order."""
    reader = open_tokens(path)
    held: list[np.ndarray] = []
    for i in range(reader.num_record_batches):
        batch = reader.get_batch(i)
        ids = batch.column("input_ids").flatten().to_numpy()
        used = batch.column("mask").flatten().true_count
        ends = batch.column("ends")
        sequence = batch.column("input_ids").type.list_size
        rows = np.repeat(np.arange(len(ends)), ends.value_lengths().to_numpy())
        places = rows * sequence + ends.flatten().field("at").to_numpy()
        at = 0
        for doc_id, place in zip(ends.flatten().field("doc_id").to_pylist(), places.tolist()):
            yield doc_id, np.concatenate([*held, ids[at : place + 1]])
            held, at = [], place + 1
        if at < used:
            held.append(ids[at:used])


def token_index(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Per document of the listed files: its place among all ids, its length and a checksum.

    Only the list of files is ordered on the driver; the ids are read where the tasks run.
    """
    listed = files.orderBy("part").collect()
    starts = accumulate((f.n_tokens for f in listed), initial=0)
    rows = [(f.path, start) for f, start in zip(listed, starts)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                index = []
                for doc_id, ids in read_documents(path):
                    index.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*index)],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    table = spark.createDataFrame(rows, "path string, start bigint")
    return table.repartition(max(1, len(rows))).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def run_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the landed documents as token files and index them from those files."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        tokenizer = file.read()
    docs = load(spark, data_dir, "documents")
    return token_index(spark, write_token_files(docs, tokenizer, f"{run_dir(spark, 'tokens')}/files"))
