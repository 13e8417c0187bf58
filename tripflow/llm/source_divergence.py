"""How the vocabulary of each source differs from its language and from other sources.

Tasks fold whole documents into stripes: a term with the number of its documents and its
count in each source. Full stripes are spilled to an exchange by term, which adds them up;
the merged stripes then give the divergences term by term. All arithmetic is in integers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.sharing import Shared
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Shares are counted in units of one billionth.
UNIT = 1_000_000_000
# Entries (a term in a source) that a task holds before it spills, about 150 MB at most.
HELD = 300_000
# Shares of terms in sources that are worked on together.
_CELLS = 1 << 20
# Terms are runs of ASCII letters, lower-cased, and of any other character beyond ASCII.
_TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalpha() else 0x20 for c in range(256)).lower()
_STRIPE = pa.struct([("source", pa.string()), ("n", pa.int64())])


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def _spill(stripes: dict[str, dict[bytes, list]]) -> Iterator[pa.RecordBatch]:
    for lang, terms in stripes.items():
        counts = [counts for _, counts in terms.values()]
        offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
        entries = pa.StructArray.from_arrays([
            pa.array([s for c in counts for s in c], pa.string()), pa.array([n for c in counts for n in c.values()], pa.int64())
        ], fields=list(_STRIPE))
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(terms), pa.string()), pa.array(terms.keys(), pa.binary()).cast(pa.string()),
            pa.array([documents for documents, _ in terms.values()], pa.int64()),
            pa.ListArray.from_arrays(offsets, entries),
        ], names=["lang", "term", "documents", "sources"])


def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of (lang, source, text) rows; a term comes once for each time they are spilled."""
    stripes: dict[str, dict[bytes, list]] = defaultdict(dict)
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
            terms = stripes[lang]
            for term, n in Counter(terms_of(text)).items():
                stripe = terms.get(term)
                if stripe is None:
                    terms[term] = [1, {source: n}]
                    held += 1
                    continue
                stripe[0] += 1
                counts = stripe[1]
                if source in counts:
                    counts[source] += n
                else:
                    counts[source] = n
                    held += 1
            if held >= HELD:
                yield from _spill(stripes)
                stripes.clear()
                held = 0
    yield from _spill(stripes)


def merged_stripes(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(lang, term, documents, sources) of each term in at least ``min_documents`` of a language.

    ``sources`` lists the sources that have the term with its count there.
    """
    stripes = docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        fold, "lang string, term string, documents bigint, sources array<struct<source: string, n: bigint>>"
    )
    # One exchange serves both aggregates. A stripe's documents go with its first entry.
    entries = stripes.repartition("lang", "term").select("lang", "term", "documents", F.posexplode("sources"))
    return (
        entries.groupBy("lang", "term", F.col("col.source").alias("source"))
        .agg(F.sum(F.when(F.col("pos") == 0, F.col("documents")).otherwise(0)).alias("documents"), F.sum("col.n").alias("n"))
        .groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("documents") >= min_documents)
    )


def shares(counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (counts + 1) / sizes), by long division so that no product overflows."""
    whole, rest = np.divmod(counts + 1, sizes)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, sizes)
        whole = whole * 1000 + digits
    return 1 + whole


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


class Sources:
    """The sources of a language in order, and how many terms each has, smoothing included."""

    def __init__(self, counts: dict[str, int], vocabulary: int):
        self.names = pa.array(sorted(counts), pa.string())
        self.sizes = np.array([counts[name] + vocabulary for name in self.names.to_pylist()], np.int64)[:, None]
        self.size = np.int64(sum(counts.values()) + vocabulary)

    def compare(self, terms: pa.Array, stripes: pa.ListArray, top: int) -> Iterator[tuple]:
        """(source, part, items, values): against each other source summed over ``terms``, and
        the terms that a source has more of than its language, the ``top`` ones and their ties."""
        counts = np.zeros((len(self.names), len(terms)), np.int64)
        entries = stripes.flatten()
        columns = np.repeat(np.arange(len(terms)), stripes.value_lengths().to_numpy())
        counts[pc.index_in(entries.field("source"), self.names).to_numpy(), columns] = entries.field("n").to_numpy()
        p, q = shares(counts, self.sizes), shares(counts.sum(axis=0), self.size)
        for i, name in enumerate(self.names.to_pylist()):
            other = np.arange(len(self.names)) != i
            yield name, "pair", self.names.filter(pa.array(other)), _divergence(p[i], p).sum(axis=1)[other]
            more = np.flatnonzero((counts[i] > 0) & (p[i] > q))
            values = _divergence(p[i, more], q[more])
            if len(values) > top:
                high = values >= np.partition(values, -top)[-top]
                more, values = more[high], values[high]
            yield name, "term", terms.take(pa.array(more)), values


def divergences(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by how much the term shares differ,
    part ``term`` the ``top`` terms that the source has more of than its language. Null texts,
    languages and sources count as ''. Rows that repeat a document count as documents each.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    kept = cut_lineage(merged_stripes(docs, min_documents), "source_divergence")
    vocabulary = {r.lang: r["count"] for r in kept.groupBy("lang").count().collect()}
    found = kept.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    # The driver holds one row per source. The result has one for each two of a language.
    counts: dict[str, dict[str, int]] = defaultdict(dict)
    for r in docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").collect():
        counts[r.lang][r.source] = r.n or 0
    shared = Shared(docs.sparkSession, {lang: Sources(own, vocabulary.get(lang, 0)) for lang, own in counts.items()})

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                sources = shared.value[lang]
                step = max(1, _CELLS // len(sources.names))
                for at in range(0, own.num_rows, step):
                    terms, stripes = own.column("term").slice(at, step), own.column("sources").slice(at, step)
                    for source, part, items, values in sources.compare(terms, stripes, top):
                        yield pa.RecordBatch.from_arrays(
                            [*(pa.array([v] * len(items), pa.string()) for v in (lang, source, part)), items, pa.array(values)],
                            names=["lang", "source", "part", "item", "value"],
                        )

    rows = cut_lineage(kept.select("lang", "term", "sources").mapInArrow(
        emit, "lang string, source string, part string, item string, value bigint"
    ), "source_divergence")
    # Sources of a language without kept terms are at distance 0 from each other.
    groups = docs.sparkSession.createDataFrame(
        [(lang, sorted(own)) for lang, own in counts.items() if lang not in vocabulary], "lang string, names array<string>"
    )
    level = groups.select("lang", F.explode("names").alias("source"), "names").select(
        "lang", "source", F.lit("pair").alias("part"), F.explode("names").alias("item"), F.lit(0).cast("bigint").alias("value")
    ).where("item != source")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    pairs = rows.where("part = 'pair'").groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    terms = rows.where("part = 'term'").select("*", rank).where(F.col("rank") <= top)
    return pairs.union(level).select("*", rank).union(terms)


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary differences between the sources of the landed documents."""
    return divergences(load(spark, data_dir, "documents"))
