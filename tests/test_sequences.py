"""Chunked order-dependent operators against brute-force Python on small made-up rows,
including rows sharing a key and time, and chunk sizes that split every key."""

import datetime as dt
import random

from tripflow.operators.sequences import keep_spaced, running_count, sessionize

BASE = dt.datetime(2021, 3, 1)


def _events(n, keys, span_seconds, seed):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), BASE + dt.timedelta(seconds=rng.randint(0, span_seconds)), i)
        for i in range(n)
    ]


def _sessions_brute(rows, gap):
    out = {}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append(t)
    for k, times in by_key.items():
        times.sort()
        start = prev = None
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out.setdefault((k, start), 0)
            out[(k, start)] += 1
            prev = t
    return out


def test_sessionize_matches_brute_force_across_chunk_borders(spark):
    rows = _events(400, ["1", "2", None], 4000, 7)
    rows += [("1", BASE, 1000), ("1", BASE + dt.timedelta(seconds=60), 1001),
             ("1", BASE + dt.timedelta(seconds=121), 1002)]
    df = spark.createDataFrame(rows, "k string, t timestamp, i int")
    for chunk in (30, 600, 3600):
        got = sessionize(df, ["k"], "t", 60, chunk_seconds=chunk).groupBy("k", "session_start").count().collect()
        assert {(r.k, r.session_start): r["count"] for r in got} == _sessions_brute(rows, 60)


def test_sessions_one_gap_apart_merge(spark):
    rows = [("2", BASE, 0), ("2", BASE + dt.timedelta(seconds=60), 1), ("2", BASE + dt.timedelta(seconds=121), 2)]
    df = spark.createDataFrame(rows, "k string, t timestamp, i int")
    got = sessionize(df, ["k"], "t", 60).groupBy("session_start").count().collect()
    assert sorted(r["count"] for r in got) == [1, 2]


def test_running_count_matches_brute_force_with_small_chunks(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "c"]), off) for off in range(500)]
    df = spark.createDataFrame(rows, "k string, off long")
    got = {r.off: r["count"] for r in running_count(df, ["k"], "off", chunk_size=7).collect()}
    seen = {}
    for k, off in rows:
        seen[k] = seen.get(k, 0) + 1
        assert got[off] == seen[k]


def test_keep_spaced_matches_brute_force(spark):
    rng = random.Random(11)
    rows = [
        (rng.choice(["x", "y"]), BASE + dt.timedelta(seconds=rng.randint(0, 7200)), p, o)
        for o in range(300) for p in [o % 2]
    ]
    df = spark.createDataFrame(rows, "g string, t timestamp, p int, o int")
    got = {(r.p, r.o) for r in keep_spaced(df, ["g"], ["t", "p", "o"], "t", 600).collect()}
    want = set()
    for g in ("x", "y"):
        last = None
        for row in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2], r[3])):
            if last is None or (row[1] - last).total_seconds() > 600:
                want.add((row[2], row[3]))
                last = row[1]
    assert got == want
