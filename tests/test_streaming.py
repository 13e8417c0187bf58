"""Streams over made-up ride messages: per-message counts, windows, lateness, branching,
the timed join, restarts, and the delimited format."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.functions.messages import decode_delimited, encode_delimited, parse_ride
from tripflow.plans.rides import match_dropoffs, run_match_dropoffs_to_pickups
from tripflow.sources.topics import TopicStore, read_topic
from tripflow.streaming.sinks import run_until_done, stream_to_table
from tripflow.streaming.transforms import branch, count_changelog, sliding_count, tumbling_count

T0 = dt.datetime(2021, 3, 1, 10, 0, 0)


def _ride(key, vendor="1", total=9.3, dropoff="2021-03-01 10:00:00"):
    # A made-up ride body: vendor 1, one passenger, location 238 to 75, payment type 2.
    return json.dumps({
        "VendorID": vendor, "passenger_count": 1, "trip_distance": 1.5, "PULocationID": 238,
        "DOLocationID": int(key), "payment_type": "2", "total_amount": total,
        "tpep_pickup_datetime": "2021-03-01 09:30:00", "tpep_dropoff_datetime": dropoff,
    })


def _write_messages(spark, folder, name, rows):
    """rows: (topic, partition, offset, key, value, timestamp) with text key and value."""
    df = spark.createDataFrame(
        [(t, p, o, k.encode() if k is not None else None, v.encode() if v is not None else None, ts)
         for t, p, o, k, v, ts in rows],
        schemas.ENVELOPE,
    )
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _changelog(spark, rows):
    folder = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    _write_messages(spark, folder, "batch1", rows)
    stream = read_topic(spark, TopicStore(path=folder + "/batch1"), "rides", stream=True)
    out = count_changelog(parse_ride(stream).filter(F.col("is_ride")), "key")
    q = out.writeStream.format("memory").queryName(f"cl_{os.getpid()}_{len(rows)}").outputMode("append").trigger(availableNow=True).start()
    run_until_done(q)
    return sorted((r.key, r["count"], r.offset) for r in spark.table(f"cl_{os.getpid()}_{len(rows)}").collect())


def test_one_message_counts_once(spark):
    assert [(k, c) for k, c, _ in _changelog(spark, [("rides", 0, 0, "75", _ride(75), T0)])] == [("75", 1)]


def test_different_keys_count_separately(spark):
    rows = [("rides", 0, 0, "100", _ride(100), T0), ("rides", 0, 1, "200", _ride(200), T0)]
    assert [(k, c) for k, c, _ in _changelog(spark, rows)] == [("100", 1), ("200", 1)]


def test_same_key_twice_in_one_batch_emits_one_then_two(spark):
    rows = [("rides", 0, 5, "100", _ride(100), T0), ("rides", 0, 6, "100", _ride(100), T0),
            ("rides", 0, 7, "100", None, T0)]
    assert _changelog(spark, rows) == [("100", 1, 5), ("100", 2, 6)]


def test_ride_joins_a_pickup_at_its_dropoff_location(spark):
    rides = spark.createDataFrame(
        [(0, 0, b"75", _ride(75, dropoff="2021-03-01 10:00:00").encode(), T0)],
        "partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    pickups = spark.createDataFrame(
        [(0, o, b"75", json.dumps({"PULocationID": 75, "tpep_pickup_datetime": pt}).encode(), T0 + dt.timedelta(minutes=m))
         for o, (pt, m) in enumerate([("2021-03-01 10:10:59", 1), ("2021-03-01 10:11:00", 2),
                                      ("2021-03-01 10:05:00", 21)])],
        "partition int, offset long, key binary, value binary, timestamp timestamp",
    )
    out = match_dropoffs(rides, pickups).collect()
    assert [(r.VendorID, r.PULocationID, r.pickupTime) for r in out] == [("1", 75, dt.datetime(2021, 3, 1, 10, 10, 59))]


def test_matches_parse_bodies_early_and_come_back_typed(spark):
    folder = tempfile.mkdtemp(prefix="matches-", dir="/tmp")
    pickup = lambda time, place=75: json.dumps({"PULocationID": place, "tpep_pickup_datetime": time})
    # Made-up bodies: sent twice, without a vendor, not an object, cut short, empty, with a time that is none.
    ride_bodies = [_ride(75), _ride(75), _ride(75, vendor=None), f"[{_ride(75)}]", _ride(75)[:-1], "7", None, _ride(75, dropoff="soon")]
    pickup_bodies = [pickup("2021-03-01 10:05:00"), pickup("1500-01-01 00:00:00", None), f"[{pickup('2021-03-01 10:05:00')}]",
                     '"x"', None, pickup("2021-02-30 10:00:00")]
    topics = {"rides": ride_bodies, "rides_pickuplocation": pickup_bodies}
    rows = [(topic, 0, o, "75", body, T0) for topic, bodies in topics.items() for o, body in enumerate(bodies)]
    rows += [("rides", 1, 0, None, _ride(75), T0), ("rides_pickuplocation", 1, 0, None, pickup("2021-03-01 10:05:00"), T0)]
    _write_messages(spark, folder, "ride_messages.parquet", rows)

    matches = run_match_dropoffs_to_pickups(spark, folder)
    dropoff, pickups = T0, [(75, dt.datetime(2021, 3, 1, 10, 5)), (None, dt.datetime(1500, 1, 1))]
    assert sorted(map(str, map(tuple, matches.collect()))) == sorted(
        str((vendor, place, time, dropoff)) for vendor in ("1", "1", None) for place, time in pickups
    )
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "json" not in plan(matches).lower()
    store = TopicStore(path=folder)
    joined = plan(match_dropoffs(*(read_topic(spark, store, topic) for topic in topics)))
    # Once to keep the bodies with a time, once for their fields, for each topic.
    assert joined.count("parseJson") == 4 and "schemaOfVariant" not in joined


def test_full_timed_join_gives_each_unmatched_row_once_in_streams_and_batches(spark):
    from tripflow.streaming.transforms import interval_join

    folder = tempfile.mkdtemp(prefix="timed-", dir="/tmp")
    # Minutes of made-up messages per batch; the last batch only moves time on.
    batches = [([0, 45], [10, 100]), ([60], [20]), ([130], [125]), ([400], [500]), ([401], [501])]
    for side in (0, 1):
        for i, minutes in enumerate(batches):
            rows = [(m, "75", T0 + dt.timedelta(minutes=m)) for m in minutes[side]]
            schema = f"id{side} int, key{side} string, t{side} timestamp"
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{side}/b{i}")
    expected = {(0, 10), (0, 20), (130, 125), (45, None), (60, None), (None, 100)}

    def joined(read, grace):
        a, b = (read.schema(f"id{s} int, key{s} string, t{s} timestamp").option("recursiveFileLookup", "true")
                .option("maxFilesPerTrigger", 1).parquet(f"{folder}/{s}") for s in (0, 1))
        return interval_join(a, b, "key0", "key1", "t0", "t1", 1200, "full", grace, grace).select("id0", "id1")

    def early(rows):
        out = [tuple(r) for r in rows if (r.id0 or 0) < 400 and (r.id1 or 0) < 400]
        assert len(out) == len(set(out))
        return set(out)

    assert early(joined(spark.read, None).collect()) == expected
    run_until_done(stream_to_table(joined(spark.readStream, "150 minutes"), f"{folder}/out", f"{folder}/ckpt"))
    assert early(spark.read.parquet(f"{folder}/out").collect()) == expected


def test_branch_threshold(spark):
    df = spark.createDataFrame([(39.99,), (40.00,)], "total_amount double")
    out = [r.target_topic for r in branch(df, F.col("total_amount") >= 40, "high", "low").collect()]
    assert out == ["low", "high"]


def test_sliding_window_places_an_event_in_two_windows(spark):
    df = spark.createDataFrame([(1, dt.datetime(2021, 3, 1, 0, 7))], "vendor_id int, t timestamp")
    out = sliding_count(df, "vendor_id", "t", "10 minutes", "5 minutes").collect()
    assert sorted(r.window_start.strftime("%H:%M") for r in out) == ["00:00", "00:05"]


def test_late_record_for_a_closed_window_is_dropped(spark):
    folder = tempfile.mkdtemp(prefix="late-", dir="/tmp")
    src = f"{folder}/in"
    os.makedirs(src)
    # Spark drops a row by the watermark of the batch before, so the late row comes two
    # batches after the one that moved the watermark past its window.
    batches = [
        [("k", T0)],
        [("k", T0 + dt.timedelta(minutes=10))],
        [("k", T0 + dt.timedelta(minutes=10, seconds=1))],
        [("k", T0 + dt.timedelta(seconds=1))],
    ]
    name = f"late_{os.getpid()}"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "key string, t timestamp").coalesce(1).write.parquet(f"{src}/b{i}")
    stream = spark.readStream.schema("key string, t timestamp").option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(src)
    counts = tumbling_count(stream, "key", "t", "10 seconds", grace="5 seconds")
    q = counts.writeStream.format("memory").queryName(name).outputMode("update").option(
        "checkpointLocation", f"{folder}/ckpt").trigger(availableNow=True).start()
    run_until_done(q)
    rows = {(r.window_start, r["count"]) for r in spark.table(name).collect()}
    assert (T0, 2) not in rows and (T0, 1) in rows


def test_restarted_landing_neither_loses_nor_repeats(spark):
    folder = tempfile.mkdtemp(prefix="land-", dir="/tmp")
    src = f"{folder}/topic"
    _write_messages(spark, src, "seg1", [("rides", 0, 0, "1", _ride(1), T0)])
    def land():
        rides = parse_ride(read_topic(spark, TopicStore(path=src), "rides", stream=True))
        run_until_done(stream_to_table(rides.select("partition", "offset", "vendor_id"), f"{folder}/out", f"{folder}/ckpt"))
    land()
    _write_messages(spark, src, "seg2", [("rides", 0, 1, "1", _ride(1), T0)])
    land()
    land()
    assert sorted(r.offset for r in spark.read.parquet(f"{folder}/out").collect()) == [0, 1]


def test_delimited_round_trip_keeps_null_places_and_short_lines(spark):
    df = spark.createDataFrame([(1, None, 3)], "a int, b int, c int")
    enc = encode_delimited(df, ["a", "b", "c"])
    fields = [("a", "int"), ("b", "int"), ("c", "int")]
    back = decode_delimited(enc, fields).select("a", "b", "c").first()
    assert tuple(back) == (1, None, 3)
    short = spark.createDataFrame([("1, 2",)], "value string")
    assert tuple(decode_delimited(short, fields).select("a", "b", "c").first()) == (1, 2, None)


def test_stream_sessions_merge_events_one_gap_apart(spark):
    from tripflow.streaming.transforms import session_count

    folder = tempfile.mkdtemp(prefix="sessions-", dir="/tmp")
    spark.createDataFrame(
        [("2", T0), ("2", T0 + dt.timedelta(seconds=60)), ("2", T0 + dt.timedelta(seconds=121))],
        "payment_type string, t timestamp",
    ).coalesce(1).write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("payment_type string, t timestamp").parquet(f"{folder}/in")
    name = f"sessions_{os.getpid()}"
    q = session_count(stream, "payment_type", "t", "60 seconds").writeStream.format("memory").queryName(
        name).outputMode("complete").trigger(availableNow=True).start()
    run_until_done(q)
    out = sorted((r.session_start, r.session_end, r["count"]) for r in spark.table(name).collect())
    assert out == [
        (T0, T0 + dt.timedelta(seconds=120), 2),
        (T0 + dt.timedelta(seconds=121), T0 + dt.timedelta(seconds=181), 1),
    ]


def test_running_counts_resume_without_double_counting(spark):
    import pandas as pd

    from tripflow.plans.rides import vendor_counts_stream
    from tripflow.sources.topics import last_per_key, read_published

    root = tempfile.mkdtemp(prefix="resume-", dir="/tmp")
    data, topics, ckpt = f"{root}/data", f"{root}/topics", f"{root}/ckpt"

    def segment(name, rows):
        os.makedirs(f"{data}/{name}")
        pd.DataFrame(
            {
                "topic": ["rides"] * len(rows),
                "partition": pd.Series([0] * len(rows), dtype="int32"),
                "offset": pd.Series([o for o, _ in rows], dtype="int64"),
                "key": [b"75"] * len(rows),
                "value": [_ride(75, vendor=v).encode() for _, v in rows],
                "timestamp": pd.Series([T0] * len(rows), dtype="datetime64[us]").dt.tz_localize("UTC"),
            }
        ).to_parquet(f"{data}/{name}/ride_messages.parquet")

    segment("seg1", [(0, "1"), (1, "1")])
    run_until_done(vendor_counts_stream(spark, data, topics, ckpt))
    segment("seg2", [(2, "1"), (3, "2")])
    run_until_done(vendor_counts_stream(spark, data, topics, ckpt))
    run_until_done(vendor_counts_stream(spark, data, topics, ckpt))
    final = last_per_key(read_published(spark, topics, "vendor_counts"), ["vendor_id"], ["batch_id"])
    assert sorted((r.vendor_id, r["count"]) for r in final.collect()) == [("1", 3), ("2", 1)]


def test_changelog_counts_carry_totals_across_batches(spark):
    import pandas as pd

    from tripflow.sources.topics import read_published
    from tripflow.streaming.sinks import publish_changelog_counts

    root = tempfile.mkdtemp(prefix="changelog-", dir="/tmp")
    data = f"{root}/data"

    def segment(name, rows):
        os.makedirs(f"{data}/{name}")
        pd.DataFrame(
            {
                "topic": ["rides"] * len(rows),
                "partition": pd.Series([0] * len(rows), dtype="int32"),
                "offset": pd.Series([o for o, _ in rows], dtype="int64"),
                "key": [k.encode() for _, k in rows],
                "value": [_ride(int(k)).encode() for _, k in rows],
                "timestamp": pd.Series([T0] * len(rows), dtype="datetime64[us]").dt.tz_localize("UTC"),
            }
        ).to_parquet(f"{data}/{name}/ride_messages.parquet")

    def run():
        stream = read_topic(spark, TopicStore(path=data, glob="ride_messages.parquet"), "rides", stream=True)
        rides = parse_ride(stream).filter(F.col("is_ride")).select("partition", "offset", F.col("key").cast("string").alias("key"))
        run_until_done(publish_changelog_counts(rides, "key", "offset", f"{root}/topics", "counts",
                                                f"{root}/ckpt", f"{root}/state", chunk_size=1))

    segment("seg1", [(0, "75"), (1, "75")])
    run()
    segment("seg2", [(2, "75"), (3, "80")])
    run()
    run()
    out = read_published(spark, f"{root}/topics", "counts")
    assert sorted((r.offset, r["count"]) for r in out.collect()) == [(0, 1), (1, 2), (2, 3), (3, 1)]


def test_stream_dedupe_processes_a_resent_record_once(spark):
    from tripflow.streaming.transforms import dedupe_stream

    folder = tempfile.mkdtemp(prefix="dedupe-", dir="/tmp")
    spark.createDataFrame(
        [("a", T0), ("a", T0 + dt.timedelta(minutes=3)), ("b", T0 + dt.timedelta(minutes=1))],
        "id string, t timestamp",
    ).coalesce(1).write.parquet(f"{folder}/in")
    stream = spark.readStream.schema("id string, t timestamp").parquet(f"{folder}/in")
    name = f"dedupe_{os.getpid()}"
    q = dedupe_stream(stream, ["id"], "t", "10 minutes").writeStream.format("memory").queryName(
        name).outputMode("append").trigger(availableNow=True).start()
    run_until_done(q)
    assert sorted(r.id for r in spark.table(name).collect()) == ["a", "b"]
