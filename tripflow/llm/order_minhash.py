"""Document fingerprints that follow the order of words, so they track edit distance.

Order MinHash: runs of words are numbered by occurrence and hashed. Of those that fall in a
bin, the two of lowest hash are taken in text order and hashed together. Texts that share
words in another order share few such pairs. Everything is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

RUN = 3
BIN_BITS = 6
LONG_WORD = 64
# Places of word runs take the low bits of a long, hashes the rest.
_PLACE_BITS = 24
_PLACE = (1 << _PLACE_BITS) - 1


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash_of(packed: Column) -> Column:
    return F.shiftright(packed, _PLACE_BITS)


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(_PLACE)))


def _occurrence(runs: Column, at: Column) -> Column:
    """How many equal hashes stand before place ``at`` of the sorted ``runs``."""
    own = _hash_of(F.get(runs, at))

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        equal = _hash_of(F.get(runs, middle)) == own
        return F.struct(
            F.when(equal, span["low"]).otherwise(F.least(middle + 1, span["high"])).alias("low"),
            F.when(equal, middle).otherwise(span["high"]).alias("high"),
        )

    start = F.struct(F.lit(0).alias("low"), at.alias("high"))
    first = F.aggregate(F.sequence(F.lit(1), F.lit(_PLACE_BITS + 1)), start, halve, lambda span: span["high"])
    repeat = (at > 0) & (_hash_of(F.get(runs, at - 1)) == own)
    return F.when(repeat, at - first).otherwise(0)


def fingerprint(text: Column) -> Column:
    """Order MinHash of a text as blank-separated entries, a bin and a hash each.

    A text of fewer words than a run is one run; so null and empty texts have one entry. Words
    of LONG_WORD characters or more, as in scripts without blanks, count character by character.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.split(text, " ")
    single = F.flatten(F.transform(
        plain, lambda w: F.when(F.char_length(w) < LONG_WORD, F.array(w)).otherwise(F.split(w, "", -1))
    ))
    words = F.when(text.rlike(f"[^ ]{{{LONG_WORD}}}"), single).otherwise(plain)
    runs = _let(words, lambda w: F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - RUN, F.lit(0))),
        lambda i: _pack(F.xxhash64(*(F.get(w, i + k) for k in range(RUN))), i),
    )))
    numbered = _let(runs, lambda r: F.sort_array(F.transform(
        r, lambda x, i: _pack(F.xxhash64(_hash_of(x), _occurrence(r, i)), x)
    )))

    def bin_of(packed: Column) -> Column:
        return F.shiftrightunsigned(packed, 64 - BIN_BITS)

    def entries(r: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(r) - 1)
        firsts = F.filter(places, lambda i: (i == 0) | (bin_of(F.get(r, i)) != bin_of(F.get(r, i - 1))))

        def entry(i: Column) -> Column:
            low, next_ = F.get(r, i), F.get(r, i + 1)
            paired = F.coalesce(bin_of(next_) == bin_of(low), F.lit(False))
            later = next_.bitwiseAND(F.lit(_PLACE)) > low.bitwiseAND(F.lit(_PLACE))
            a, b = _hash_of(low), _hash_of(next_)
            both = F.when(~paired, F.xxhash64(a)).when(later, F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
            return F.lower(F.concat(
                F.lpad(F.hex(bin_of(low)), 2, "0"), F.lpad(F.hex(both.bitwiseAND(F.lit(0xFFFFF))), 5, "0")
            ))

        return F.transform(firsts, entry)

    return F.array_join(_let(numbered, entries), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal entries among the bins that either fingerprint fills, from 0 to 1."""

    def bins(entries: Column) -> Column:
        return F.transform(entries, lambda e: F.substring(e, 1, 2))

    a, b = F.split(a, " "), F.split(b, " ")
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(bins(a), bins(b)))


def range_starts(ids: DataFrame, ranges: int) -> list[int]:
    """First ids of up to ``ranges`` ranges that hold about as many of the ids each."""
    shares = [i / ranges for i in range(1, ranges)]
    found = ids.agg(F.percentile_approx("doc_id", shares, 10 * ranges)).first()[0] if shares else None
    return sorted(set(found or []))


def _range_of(doc_id: Column, starts: list[int]) -> Column:
    """How many of the sorted ``starts`` are at most ``doc_id``, by halving; null comes first."""
    if not starts:
        return F.when(doc_id.isNull(), -1).otherwise(0)
    known = F.array(*map(F.lit, starts)) if len(starts) < 8 else F.from_json(F.lit(str(starts)), "array<bigint>")

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        above = F.coalesce(F.get(known, middle) > doc_id, F.lit(True))
        return F.struct(
            F.when(above, span["low"]).otherwise(F.least(middle + 1, span["high"])).alias("low"),
            F.when(above, middle).otherwise(span["high"]).alias("high"),
        )

    start = F.struct(F.lit(0).alias("low"), F.lit(len(starts)).alias("high"))
    steps = F.sequence(F.lit(0), F.lit(len(starts).bit_length()))
    return F.when(doc_id.isNull(), -1).otherwise(F.aggregate(steps, start, halve, lambda span: span["low"]))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited copy, and compare both and the next document.

    The edited copy has the last half of its characters replaced by the beginning of the next
    document in doc_id order; the first follows the last. Null texts are empty and null ids
    come first. Rows that share an id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = _range_of(F.col("doc_id"), range_starts(texts.select("doc_id"), ranges))
    # One row for each range. Its first document is also sent to the range before it, as a guest
    # behind that one's own, so texts are exchanged once and each finds the next one beside it.
    firsts = sorted((r.part, r.doc_id) for r in texts.groupBy(part.alias("part")).agg(F.min("doc_id").alias("doc_id")).collect())
    hosts = [(doc_id, firsts[i - 1][0]) for i, (_, doc_id) in enumerate(firsts)]
    hosts = F.broadcast(spark.createDataFrame(hosts, "first_id bigint, part int"))
    guests = texts.join(hosts, F.col("doc_id").eqNullSafe(F.col("first_id")))
    dealt = texts.select(part.alias("part"), F.lit(False).alias("guest"), "doc_id", "text").union(
        guests.select("part", F.lit(True), "doc_id", "text")
    )
    following = Window.partitionBy("part").orderBy("guest", "doc_id", "text")
    rows = dealt.repartition("part").select("*", fingerprint(F.col("text")).alias("fingerprint")).select(
        "*", F.lead("text").over(following).alias("next_text"), F.lead("fingerprint").over(following).alias("next_fingerprint"),
    ).where("not guest")

    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    prints = rows.select(
        "doc_id", n_chars.cast("bigint").alias("n_chars"), "fingerprint", "next_fingerprint",
        F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
    ).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint",
    )
    prints = cut_lineage(prints, "fingerprints")
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order MinHash of the landed documents and how it answers to edits."""
    return edit_sensitivity(load(spark, data_dir, "documents"))
