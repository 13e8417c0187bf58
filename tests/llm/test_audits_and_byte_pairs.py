"""Filter audit, source divergence and byte-level BPE against brute-force versions.

All texts are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tripflow.llm import byte_pairs, filter_audit, source_divergence
from tripflow.llm.sharing import Shared
from tripflow.llm.word_cache import LONGEST, WordCache

# Two columns bear names that the operators use too.
SCHEMA = "doc_id bigint, text string, lang string, source string, part string, n int"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = [None, "", " ", "\n\n", "x", "é", "Zeile eins\nZeile zwei", "日本語 テキスト 🎉", "a\x85b　c \x1c d", "I'm HE'S 'll",
       "a" * 3000, "日本語" * 5000, "word " * 3000]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("He", "wa", "é", "zu", "Ä") for b in ("lm", "ss", "tö", "k#", "no", "RA")]
    rows = [(i, text, None, None) for i, text in enumerate(ODD)]
    for i in range(len(ODD), 160):
        n = rng.choice([5, 199, 200, 260])
        text = " ".join(rng.choice(words[: rng.choice([4, 30])]) + str(rng.randrange(400)) for _ in range(n))
        # Numbers make words distinct; without them a text repeats itself.
        text = re.sub(r"\d", "", text) if i % 3 == 0 else text
        text = rows[rng.randrange(i)][1] if i % 5 == 0 else text
        rows.append((i, text, rng.choice(["en", "de", None]), rng.choice(["big", "big", "big", "s2", "s3", None])))
    rows += [(20, rows[20][1], "en", "big"), (None, "wass helm", "en", "s2"), (None, "wass helm", "en", "s2")]
    return [*rows, (500, "12 3", "xx", "s1"), (501, "", "xx", "s2"), (502, "only once", "yy", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "p", 1) for r in rows], SCHEMA).repartition(5)


def test_filter_audit_matches_running_every_order(spark, docs, rows):
    judged = filter_audit.apply_filters(docs).withColumn("good", F.col("doc_id") % 3 == 0)
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit(judged, ["good"]).collect()}
    parts = defaultdict(list)
    for i, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _, _ in rows),
        }
        parts[source or ""].append(({k for k, v in fails.items() if v}, i is not None and i % 3 == 0))
    assert len(got) == len(parts) * 600
    for part, own in parts.items():
        shapley = Counter()
        for order in itertools.permutations("ABCDE"):
            left = list(own)
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                shapley[name] += len(gone)
                failing = sum(name in d[0] for d in own)
                want = (len(left), len(gone), failing - len(gone), sum(d[0] == {name} for d in own), sum(d[1] for d in gone))
                assert tuple(got[part, "".join(order), step])[3:8] == want
        assert {r.filter_order[r.step - 1]: r.shapley for k, r in got.items() if k[0] == part} == {k: shapley[k] for k in "ABCDE"}


def test_wide_counters_hold_counts_beyond_32_bits(spark):
    counters = filter_audit.wide_counters("AB")
    total = (1 << 40) * counters[1] + 3 * counters[3]  # fail A alone, fail both
    assert np.frombuffer(total.to_bytes(32, "little"), "<i8").tolist() == [(1 << 40) + 3, 0, 3, 1 << 40]


@pytest.mark.parametrize("held", [50, 300_000])
def test_source_divergence_matches_brute_force(docs, rows, held, monkeypatch):
    monkeypatch.setattr(source_divergence, "HELD", held)
    monkeypatch.setattr(source_divergence, "_CELLS", held)
    top = 7
    got = sorted(tuple(r) for r in source_divergence.divergences(docs, top=top).collect())
    found, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang].add(source)
        found[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
    want = []
    for lang, sources in groups.items():
        kept = [t for t, n in found[lang].items() if n >= 3]

        def share(source, term):
            own = counts[lang, source]
            return 1 + 1_000_000_000 * (own[term] + 1) // (sum(own[t] for t in kept) + len(kept))

        for a in sources:
            pairs = [
                (b, sum((share(a, t) - share(b, t)) ** 2 // share(b, t) for t in kept)) for b in sources if b != a
            ]
            terms = [
                (t, (share(a, t) - share(None, t)) ** 2 // share(None, t)) for t in kept
                if counts[lang, a][t] and share(a, t) > share(None, t)
            ]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:limit]
                want += [(lang, a, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)]
    assert got == sorted(want)


def test_shares_stay_exact_for_very_large_counts():
    counts, size = [0, 1, 3 * 10**14 + 7], 8 * 10**15 + 1
    want = [1 + source_divergence.UNIT * (c + 1) // size for c in counts]
    assert source_divergence.shares(np.array(counts), np.int64(size)).tolist() == want


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.load_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs(ranks):
    return byte_pairs.BytePairs(ranks, byte_pairs.split_pattern())


def test_byte_pairs_equal_tiktoken_and_decode_to_the_text(spark, docs, rows, ranks, pairs):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    model = Shared(spark, pairs)
    got = byte_pairs.decode(byte_pairs.encode(docs, model), model).collect()
    key = lambda r: (str(r[0]), r[1])
    want = []
    for i, text, _, _ in rows:
        ids = plain.encode_ordinary(text or "")
        want.append((i, len(ids), np.array(ids, "<u4").tobytes(), (text or "").encode()))
    assert sorted((tuple(map(lambda v: bytes(v) if isinstance(v, bytearray) else v, r)) for r in got), key=key) == sorted(want, key=key)


def test_byte_pairs_equal_tiktoken_on_random_text(ranks, pairs):
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(9)
    texts = ["".join(rng.choices("aabcdeilnnorsst  \n'.,é日本ß013́", k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(chr(rng.choice([rng.randrange(0x300), rng.randrange(0xE000, 0x110000)])) for _ in range(9)) for _ in range(500)]
    for text, ids in zip(texts, pairs.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(text)


def test_merges_that_never_happen_leave_a_token_for_whole_words_only():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"xyz": 258, b"abc": 259, b"aa": 260}
    pairs = byte_pairs.BytePairs(ranks, re.compile(r"\w+"))
    assert pairs.encode_word(b"xyz") == [258] and pairs.encode_word(b"xyzx") == [*b"xyzx"]
    assert pairs.encode_word(b"abcbc") == [259, 257] and pairs.encode_word(b"aaab") == [260, 256]


def test_long_words_are_not_remembered():
    cache = WordCache(lambda words: [w.encode() for w in words], limit=3)
    texts = [["a", "b" * (LONGEST + 1)], ["c", "d", "e", "f", "a"]]
    assert cache(texts) == ["".join(t).encode() for t in texts]
    assert len(cache.known) == 3 and max(map(len, cache.known)) == 1


def test_audits_accept_tables_without_rows(spark, docs, pairs):
    none = docs.limit(0)
    judged = filter_audit.apply_filters(none).withColumn("good", F.lit(True))
    assert filter_audit.audit(judged, ["good"]).collect() == []
    assert source_divergence.divergences(none).collect() == []
    assert byte_pairs.encode(none, Shared(spark, pairs)).collect() == []
