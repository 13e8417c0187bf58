"""Each text operator against a brute-force version, a round trip or held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import itertools
import os
import random
import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tripflow.llm import (
    crf,
    cross_entropy,
    decontamination,
    language,
    order_minhash,
    page_text,
    pieces,
    simhash,
    suffix_runs,
    token_files,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, score string, hits int"  # two names that operators use too
ODD = [None, "", " ", "\n\n", "x", "Zeile eins\nZeile zwei", "日本語 テキスト 🎉", "a▁b  c ", "word " * 3000]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def prose(rng, words, n):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    base = [prose(rng, words, rng.randint(1, 120)) for _ in range(60)]
    edited = [t.replace("w1 ", "v ", 1) for t in base[:25]]
    glued = [base[i] + " " + prose(rng, words, 15) + " " + base[i + 1] for i in range(20)]
    return [*ODD, *base, *base[:10], *edited, *glued]


def test_benchmark_passages_match_brute_force(spark, texts):
    items = [(1, " ".join(texts[20].split()[:30])), (2, "W5"), (2, "w6 w7"), (3, None), (None, "x"), (4, "")]
    got = decontamination.contamination(
        table(spark, texts), spark.createDataFrame(items, "item_id int, text string"), window=10
    ).collect()
    windows = {}
    for item, text in items:
        words = [w.decode() for w in decontamination.words_of((text or "").encode())]
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add("" if item is None else str(item))
    assert len(got) == len(texts)
    for row in got:
        words = [w.decode() for w in decontamination.words_of((texts[row.doc_id] or "").encode())]
        hit, found = set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(row)[1:6] == (len(words), len(hit), len(found), digest, bool(hit))


def test_simhash_groups_match_all_pairs(spark, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in got.items()}
    assert prints[0] == prints[1] == prints[2] == 0
    root = {i: i for i in prints}
    for _ in prints:  # smallest id spreads until nothing changes
        new = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == root:
            break
        root = new
    assert {i: r.component_id for i, r in got.items()} == root
    kept = simhash.keep_first(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(root.values()))


@pytest.mark.parametrize("crowd,range_bytes", [(3, 32 << 20), (20_000, 32 << 20), (3, 1000), (20_000, 1000)])
def test_repeats_match_brute_force(spark, texts, crowd, range_bytes, monkeypatch):
    monkeypatch.setattr(suffix_runs, "CROWD", crowd)
    monkeypatch.setattr(suffix_runs, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(suffix_runs, "MOST_BORDERS", 3)
    size = suffix_runs.LENGTH
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in data for i in range(len(t) - size + 1))
    for row in suffix_runs.repeat_report(table(spark, texts)).collect():
        text = data[row.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - size + 1):
            if seen[text[i : i + size]] > 1:
                gone[i : i + size] = b"\1" * size
        kept = bytes(c for c, g in zip(text, gone) if not g)
        runs = len(re.findall(rb"\x01+", bytes(gone)))
        assert tuple(row)[1:] == (len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest())


def test_runs_merge_in_order_with_common_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)) for n in (0, 1, 30, 17, 5)]
    merged = list(suffix_runs.merge_runs([suffix_runs.decode_run(*suffix_runs.front_code(r)) for r in runs]))
    assert [s for _, s, _ in merged] == sorted(itertools.chain(*runs))
    for (_, a, _), (_, b, k) in itertools.pairwise(merged):
        assert k == len(os.path.commonprefix([a, b]))


def test_chain_marginals_and_labels_match_enumeration():
    rng = np.random.default_rng(0)
    model = crf.LinearChain(rng.normal(size=(9, 2)), rng.normal(size=(2, 2)))
    features, first = rng.integers(0, 9, (150, 2)), np.zeros(150, bool)
    first[[0, 7, 8, 15]] = True
    scores = model.scores(features)
    chances, labels = model.marginals(scores, first), model.best_labels(features, first)
    for a, b in ((0, 7), (7, 8), (8, 15)):
        total, best = np.zeros((2, b - a)), []
        for path in itertools.product((0, 1), repeat=b - a):
            value = sum(scores[a + i, k] for i, k in enumerate(path))
            value += sum(model.moves[i, j] for i, j in itertools.pairwise(path))
            best.append((value, path))
            total[path, range(b - a)] += np.exp(value)
        assert np.allclose(total / total.sum(axis=0), chances[:, a:b])
        assert tuple(labels[a:b]) == max(best)[1]


def test_toxic_documents_are_found_and_clean_ones_kept(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = prose(rng, words, 40).split()
        if i % 6 == 0:
            for _ in range(4):
                text.insert(rng.randrange(40), rng.choice(["grumblefoo", "snarkbar"]))
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(601, None)], "doc_id bigint, toxic int")
    model = toxicity.fit_tables(docs, labels)
    kept = {r.doc_id for r in toxicity.remove_toxic(docs, model).collect()}
    held_out = [i for i, _, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(i in kept) == (i % 6 != 0) for i in held_out]) > 0.97
    odd = toxicity.remove_toxic(table(spark, ODD), model)
    assert odd.count() == len(ODD) and odd.columns == ["doc_id", "text", "score", "hits"]
    assert toxicity.fit_tables(docs.limit(0), labels.limit(0)).calibration[0] < 0


def test_token_files_hold_what_the_tokenizer_gives(spark, texts, tmp_path):
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as file:
        tokenizer = file.read()
    files = token_files.write_token_files(table(spark, texts), tokenizer, str(tmp_path), sequence=64)
    plain, start = Tokenizer.from_str(tokenizer), 0
    for row in sorted(token_files.token_index(spark, files).collect()):
        ids = [*plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    batch = token_files.open_tokens(files.first().path).get_batch(0)
    assert batch.column("input_ids").type.list_size == batch.column("mask").type.list_size == 64


def test_words_are_encoded_together_as_each_text_alone():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as file:
        tokenizer = Tokenizer.from_str(file.read())
    rng = random.Random(6)
    signs = [*" \n\t a,é'1#\x1c\x85\xa0\u2003\u2014\u3000漢あ", "<|endoftext|>", " word"]
    texts = [*ODD, "a\n ", "b", *("".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(3000))]
    for normalizer in (None, normalizers.NFD()):
        if normalizer:
            tokenizer.normalizer = normalizer
        encoder = token_files.WordEncoder(tokenizer.to_str())
        expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
        for _ in range(2):  # the second time from memory
            found = encoder.encode(pa.array(texts))
            assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in found] == expected


def test_many_distinct_words_take_few_calls_of_the_tokenizer():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json") as file:
        encoder = token_files.WordEncoder(file.read())
    plain, sent = encoder.tokenizer, []

    class Counting:
        normalizer = None

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    text = " ".join(f"w{i}" for i in range(6400))
    for _ in range(2):
        list(encoder.encode(pa.array([text])))
    assert "".join(sent) == text and len(sent) == 100


def test_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    stems = {"aa": ["the", "ing", "tion"], "bb": ["sch", "ung", "eit"], "cc": ["eau", "oux", "ent"]}
    rows = [(i, prose(rng, stems[k], 30), k) for i, k in enumerate(list(stems) * 40)]
    docs = spark.createDataFrame([*rows, (998, None, "aa"), (999, "12 !", None)], "doc_id bigint, text string, lang string")
    found = language.predict(docs, language.build_filter(docs.where("doc_id % 2 = 0 or doc_id > 900"))).collect()
    truth = {i: k for i, _, k in rows} | {998: "und", 999: "und"}
    assert {r.doc_id: r.lang_pred for r in found} == truth


def test_fingerprints_follow_word_order(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    text = prose(rng, words, 400)
    shuffled = text.split()
    rng.shuffle(shuffled)
    docs = [text, text, text.replace("w7 ", "q "), " ".join(shuffled), *ODD]
    rows = {r.doc_id: r for r in order_minhash.edit_sensitivity(table(spark, docs)).collect()}
    assert len(rows) == len(docs)
    assert rows[0].fingerprint == rows[1].fingerprint and rows[0].near_next == 1
    assert rows[1].near_next > 0.6 and rows[2].near_next < 0.1
    for i, body in enumerate(docs):
        body, after = body or "", docs[(i + 1) % len(docs)] or ""
        half = len(body) // 2
        edited = body[: len(body) - half] + after[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(body), hashlib.sha256(edited.encode()).hexdigest())


def order_minhash_of(text):
    """The fingerprint by plain sorting and counting."""
    signed = lambda n: n - (1 << 64) if n >> 63 else n

    def mix(*values):
        seed = 42
        for data in values:
            data = data.encode() if isinstance(data, str) else data if isinstance(data, bytes) else struct.pack("<q", data)
            seed = xxhash.xxh64_intdigest(data, seed)
        return signed(seed)

    words = [c for w in text.split(" ") for c in (w if len(w) >= order_minhash.LONG_WORD else [w])]
    runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))]
    top = lambda n: n >> 24
    seen, packed = Counter(), []
    for place, run in enumerate(runs):
        own = top(mix(*run))
        packed.append((top(mix(own, struct.pack("<i", seen[own]))), place))
        seen[own] += 1
    bins = {}
    for own, place in sorted(packed):
        bins.setdefault((own & (1 << 40) - 1) >> 34, []).append((own, place))
    entries = []
    for number, found in bins.items():
        chosen = [own for own, _ in sorted(found[:2], key=lambda f: f[1])]
        entries.append(f"{number:02x}{mix(*chosen) & 0xFFFFF:05x}")
    return sorted(entries)


def test_fingerprints_match_brute_force(spark, texts):
    rng = random.Random(11)
    unspaced = "".join(rng.choices("春夏秋冬山川草木花鳥風月", k=900))
    extra = [unspaced, unspaced[:450] + "雪" + unspaced[450:], "a b a b a b a b c"]
    rows = {r.doc_id: r for r in order_minhash.edit_sensitivity(table(spark, [*extra, *texts])).collect()}
    for i, text in enumerate([*extra, *texts]):
        assert sorted(rows[i].fingerprint.split(" ")) == order_minhash_of(text or "")
    assert rows[0].near_next > 0.9


def test_fingerprints_of_repeated_and_missing_ids(spark):
    docs = [(None, "n"), (1, "bb"), (1, "aa"), (7, "cccc"), (7, "cccc")]
    rows = order_minhash.edit_sensitivity(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert sorted((r.doc_id or 0, r.edited_sha256) for r in rows) == sorted(
        [(0, digest("n")), (1, digest("ab")), (1, digest("bc")), (7, digest("cccc")), (7, digest("ccn"))]
    )


def test_main_text_leaves_clutter_out(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
        "<article><h1>Title {0}</h1><p>Some text &amp; more of it,\n with   words {0}.<p>Second part, long enough.</article>"
        "<div class=ad>Buy this now.</div><footer>&copy; someone</footer></body></html>"
    )
    rows = [(i, "u", page.format(i)) for i in range(30)] + [(30, None, None), (31, "u", ""), (32, "u", "<p")]
    got = {r.page_id: r for r in page_text.extract(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3].text == "Title 3\nSome text & more of it, with words 3.\nSecond part, long enough."
    assert got[3].n_chars == len(got[3].text) and got[30].text == got[31].text == ""


def test_main_text_learns_from_rare_marked_pages(spark):
    marked = "<nav>Home</nav><article><p>Some text, long enough.<p>And more of it.</article><footer>End</footer>"
    rows = [(i, "u", "<p>Nothing marked.") for i in range(60)] + [(60, "u", marked)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract(pages, sample=1).collect()}
    assert got[60] == "Some text, long enough.\nAnd more of it."


@pytest.mark.parametrize("wrapper", [
    '<div class="content-sidebar-wrap">{}</div>', '<div class="has-sidebar">{}</div>', "<form>{}</form>",
    '<main><div class="has-sidebar">{}</div></main>',
])
@pytest.mark.parametrize("article", ["<article>{}</article>", "<div>{}</div>"])
def test_wrappers_around_a_page_are_no_clutter(wrapper, article):
    text = "<p>" + "The harbour was quiet that morning. " * 5 + "</p>"
    rest = '<div class="site-nav">Home</div><div class="related"><article>Next</article></div><aside>More</aside>'
    if "article" not in article:
        rest = rest.replace("article", "p")
    page = f"<body>{wrapper.format(article.format(text + '<div class=comment-list>Nice</div>') + rest)}</body>"
    marks = {b.text.split()[0]: b.clutter for b in page_text.blocks_of(page)}
    assert marks == {"The": False, "Nice": True, "Home": True, "Next": True, "More": True}


def test_broken_and_deep_pages_are_read_in_linear_time():
    for broken in ('<a href="x>', "<a title='", "<p ", "<!x", '<a ">" ', "<div>x", "<b", "&lt;<"):
        start = time.monotonic()
        page_text.blocks_of("<p>First words.</p>" + broken * (1_000_000 // len(broken)))
        assert time.monotonic() - start < 20, broken
    start = time.monotonic()
    page_text.blocks_of('<a href="x' * 100_000)
    assert time.monotonic() - start < 1


def test_formulas_and_icons_stay_inside_their_sentence():
    page = ('<article><p>As <math><mi>x</mi><mo>+</mo><mn>1</mn><annotation>x+1</annotation></math> grows, <svg/>it '
            'ends<svg><text>icon</text></svg>.</p><p title="open>Next part</p></article>')
    assert [b.text for b in page_text.blocks_of(page)] == ["As x+1 grows, it ends.", "Next part"]


def test_pieces_give_the_text_back_and_score_best(spark, texts):
    model = pieces.load_model(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    rows = pieces.encode_pieces(table(spark, texts), model).collect()
    assert all(r.restored for r in rows) and {r.doc_id for r in rows if r.pieces is None} == {0}
    score = {p: s for p, s in zip(model.pieces, model.scores)}
    for word in (b"\xe2\x96\x81token", b"reading", b"abab"):
        cuts = (
            [word[a:b] for a, b in itertools.pairwise([0, *inner, len(word)])]
            for n in range(len(word)) for inner in itertools.combinations(range(1, len(word)), n)
        )
        best = max(sum(score.get(p, -1e9) for p in split) for split in cuts)
        assert sum(model.scores[i] for i in pieces.best_pieces(model, word)) == pytest.approx(best)


def test_cross_entropy_prefers_target_like_texts(spark):
    rng = random.Random(6)
    good, rest = [f"g{i}" for i in range(50)], [f"r{i}" for i in range(50)]
    docs = [(i, prose(rng, good if i % 2 else rest, 50)) for i in range(200)] + [(200, None), (201, "")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    target = frame.where("doc_id % 4 = 1").select("doc_id")
    marked = frame.select("text", (F.col("doc_id") % 4 == 1).alias("target"))
    rows = {r.doc_id: r.score for r in cross_entropy.score(frame, cross_entropy.fit(marked), target).collect()}
    assert rows[200] == rows[201] == 0
    assert min(rows[i] for i in range(1, 200, 2)) > max(rows[i] for i in range(0, 200, 2))


def test_cross_entropy_counts_every_word_and_pair(spark):
    rng = random.Random(7)
    rare = [f"n{i}" for i in range(70_000)]
    texts = [prose(rng, ["a", "b", *rare[:40]], 60) for _ in range(20)] + [" ".join(rare), " ".join(rare[::-1])]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    target = frame.where("doc_id % 2 = 1").select("doc_id")
    models = cross_entropy.fit(frame.select("text", (F.col("doc_id") % 2 == 1).alias("target")))
    got = {r.doc_id: r for r in cross_entropy.score(frame, models, target).collect()}
    split = [["", *t.split()] for t in texts]
    for i, words in enumerate(split):
        for side, loss in ((1, got[i].target_loss), (0, got[i].other_loss)):
            rest = [w for k, w in enumerate(split) if k % 2 == side and k != i]
            single = Counter(itertools.chain.from_iterable(rest))
            pairs = Counter(p for w in rest for p in itertools.pairwise(w))
            size = sum(single.values()) - single[""] + len({w for s in split for w in s})
            want = [
                -np.log((pairs[a, b] + 100 * (single[b] + 1) / size) / (single[a] + 100))
                for a, b in itertools.pairwise(words)
            ]
            assert loss == pytest.approx(np.mean(want), rel=1e-9)


def test_short_items_cut_nothing_and_rows_without_id_stay(spark):
    long = " ".join(f"b{i}" for i in range(12))
    docs = table(spark, [f"yes we say yes and {long} then no more of that today my friend ok yes fine"])
    items = spark.createDataFrame([(1, "yes"), (2, "No"), (3, long)], "item_id int, text string")
    assert decontamination.remove_passages(docs, items).first().text == (
        "yes we say yes and  then no more of that today my friend ok yes fine"
    )
    rows = [(None, "one two three four"), (None, "five six seven eight"), (None, "five six seven eight"),
            (4, "nine ten eleven"), (4, "twelve thirteen fourteen"), (2, "nine ten eleven"), (9, None), (8, "")]
    kept = simhash.keep_first(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [
        (0, "five six seven eight"), (0, "one two three four"), (2, "nine ten eleven"), (4, "twelve thirteen fourteen"), (8, ""),
    ]


def test_pipeline_keeps_clean_rows_and_accepts_odd_ones(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    prose_rows = [(i, prose(rng, words, 80), "en", "s", 1) for i in range(60)]
    passage = " ".join(words[:40])
    odd = [(100, None), (101, ""), (None, "a lone text"), (None, "another lone text"), (5, "same id, other text"),
           (102, prose_rows[0][1]), (103, prose(rng, words, 80) + " " + passage)]
    rows = prose_rows + [(i, t, None, None, None) for i, t in odd]
    schema = "doc_id bigint, text string, lang string, source string, n_chars int"
    for name, docs in (("full", rows), ("none", [])):
        folder = tmp_path / name
        spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(0, 1, 0)] if docs else [], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([(1, passage), (2, "w7")], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
        kept = corpus_pipeline.run(spark, str(folder)).collect()
        ids = sorted(r.doc_id for r in kept if r.doc_id is not None)
        assert ids == ([*range(5), 5, *range(5, 60), 100, 103] if docs else [])
        assert sum(r.doc_id is None for r in kept) == (2 if docs else 0)


def test_operators_accept_tables_without_rows(spark):
    docs = table(spark, ["x"]).limit(0)
    items = spark.createDataFrame([], "item_id int, text string")
    for out in (
        decontamination.remove_passages(docs, items), simhash.keep_first(docs), suffix_runs.remove_repeats(docs),
        order_minhash.edit_sensitivity(docs), language.predict(docs, language.build_filter(docs.withColumn("lang", F.lit("a")))),
    ):
        assert out.collect() == []


def test_rows_that_repeat_id_and_text_lose_it(spark):
    long, short = "Ein langer Satz ohne Ende. " * 9, "kurz"
    docs = spark.createDataFrame([(1, long), (1, long), (2, short), (2, short)], "doc_id int, text string")
    out = suffix_runs.repeat_report(docs).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in out) == [(1, len(long), len(long))] * 2 + [(2, 4, 0)] * 2
