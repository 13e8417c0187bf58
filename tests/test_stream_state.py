"""Stream jobs that keep state over several batches, against results that no batch cut changes.

All messages are made up for the tests.
"""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.plans import live, rides
from tripflow.sources.topics import TopicStore, read_topic
from tripflow.streaming.lateness import LateWindowCounts
from tripflow.streaming.sinks import run_until_done
from tripflow.streaming.timed_join import TimedJoin

T0 = dt.datetime(2021, 3, 1, 10, 0, 0)


def land(spark, batches):
    """A topic folder with one file for each list of (topic, partition, offset, key, value, minute)."""
    folder = tempfile.mkdtemp(prefix="topic-", dir="/tmp")
    for i, rows in enumerate(batches):
        add(spark, folder, i, rows)
    return folder


def add(spark, folder, i, rows):
    data = [
        (t, p, o, None if k is None else k.encode(), None if v is None else v.encode(), T0 + dt.timedelta(minutes=m))
        for t, p, o, k, v, m in rows
    ]
    spark.createDataFrame(data, schemas.ENVELOPE).coalesce(1).write.parquet(f"{folder}/{i}")


RIDES, PICKUPS = "rides", "rides_pickuplocation"
# The pickup at minute 5 comes when its ride's window has long closed, and so does the ride at minute 31.
LATE = [
    [(RIDES, 0, 0, "75", "{}", 0), (RIDES, 0, 1, "75", "{}", 90), (PICKUPS, 0, 0, "75", "{}", 30), (PICKUPS, 0, 1, "9", "{}", 0)],
    [(RIDES, 0, 2, "8", "{}", 200), (PICKUPS, 0, 2, "8", None, 200)],
    [(PICKUPS, 0, 3, "75", "{}", 5), (RIDES, 0, 3, "75", "{}", 31), (RIDES, 1, 0, "75", "{}", 300)],
    [(PICKUPS, 0, 4, "75", "{}", 320), (PICKUPS, 0, 5, "75", "{}", 321)],
]


@pytest.mark.parametrize("files", [None, 1])
def test_timed_outer_join_does_not_depend_on_batches(spark, files):
    store = TopicStore(land(spark, LATE), files_per_batch=files)
    got = {tuple(r) for r in rides.rides_and_pickups(spark, store).collect()}
    assert got == {
        (0, 0, 0, 3, "75"), (0, 1, None, None, "75"), (0, 2, None, None, "8"), (0, 3, 0, 0, "75"), (1, 0, 0, 4, "75"),
    }
    gaps = [tuple(r) for r in rides.taxi_supply_gaps(spark, store).collect()]
    hour = lambda n: T0 + dt.timedelta(hours=n)
    assert sorted(gaps) == sorted([
        ("75", hour(0), 2, 0, 0), ("75", hour(1), 0, 1, 0), ("75", hour(5), 1, 0, 1), ("8", hour(3), 0, 1, 0), ("9", hour(0), 0, 0, 1),
    ])


def test_unmatched_rows_come_once_when_their_window_closes(spark):

    store, work = TopicStore(land(spark, LATE), files_per_batch=1), tempfile.mkdtemp(prefix="join-", dir="/tmp")

    def side(topic):
        return read_topic(spark, store, topic, stream=True).where("value is not null").select(
            "partition", "offset", F.col("key").cast("string").alias("key"), F.col("timestamp").alias("time"))

    join = TimedJoin(f"{work}/join", f"{work}/checkpoint", 1200)
    for _ in range(2):  # the second start finds nothing new
        run_until_done(join.start(side(RIDES), side(PICKUPS)))
    log = sorted((r.side, r.partition, r.offset) for r in join.unmatched(spark).collect())
    # Rides 0 and 1 and both early pickups, then ride 2; the late pickup and ride found partners at once.
    assert log == [("left", 0, 0), ("left", 0, 1), ("left", 0, 2), ("right", 0, 0), ("right", 0, 1)]
    assert join.result(spark).count() == 5


def test_messages_without_a_partner_are_found_without_forming_pairs(spark):
    minute, within = 60, 1200
    # Seconds of messages per key: at both ends of the bound, across and inside stretches, many at once, sent twice.
    rows = [("75", s) for s in (0, 1199, 1200, 40 * minute, 40 * minute, 100 * minute, 6001)] + [("8", 0), (None, 0), ("", 5)]
    others = [("75", s) for s in (2400, 3600, 3601, 3700, 3700, 4799, 4801, -1201)] + [("9", 0), (None, 0), ("", 1205)]

    def frame(messages):
        data = [(0, i, key, T0 + dt.timedelta(seconds=s)) for i, (key, s) in enumerate(messages)]
        return spark.createDataFrame(data, "partition int, offset bigint, key string, time timestamp")

    join = TimedJoin("unused", "unused", within)
    for own, other in ((rows, others), (others, rows), (rows, [])):
        alone = join._unpaired(frame(own), frame(other))
        want = [i for i, (k, s) in enumerate(own) if not any(k is not None and k == l and abs(s - t) <= within for l, t in other)]
        assert sorted(r.offset for r in alone.collect()) == want
        assert 0 < len(want)
        assert "LeftOuter" not in alone._jdf.queryExecution().analyzed().toString()


def ride(pickup="2021-03-01 09:30:00", location=7, amount=1.25, dropoff="2021-03-01 09:50:00"):
    return json.dumps({"VendorID": "1", "PULocationID": location, "total_amount": amount,
                       "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff})


def test_only_rides_after_the_first_start_are_counted(spark):
    folder = land(spark, [[(RIDES, 0, 0, "75", ride(), 0), (RIDES, 1, 5, "75", ride(), 0)]])
    store, work = TopicStore(folder), tempfile.mkdtemp(prefix="new-", dir="/tmp")
    assert live.count_new_rides(spark, store, work).collect() == []
    add(spark, folder, 1, [(RIDES, 0, 1, "75", ride(), 1), (RIDES, 1, 6, "75", ride(), 0), (RIDES, 2, 0, "75", ride(), 0)])
    assert [tuple(r) for r in live.count_new_rides(spark, store, work).collect()] == [("1", 3)]
    add(spark, folder, 2, [(RIDES, 0, 2, "75", ride(), 2)])
    assert [tuple(r) for r in live.count_new_rides(spark, store, work).collect()] == [("1", 4)]


@pytest.mark.parametrize("files", [None, 1])
def test_late_messages_are_set_aside_and_state_expires(spark, files):
    minutes = [[0, 9, 16, 8], [14, 12, 2], [40, 24, 39], [130]]  # windows of ten minutes, five late
    offset, batches = 0, []
    for own in minutes:
        batches.append([(RIDES, 0, offset + i, "75", "{}", m) for i, m in enumerate(own)])
        offset += len(own)
    store = TopicStore(land(spark, batches), files_per_batch=files)
    counts, late = live.late_window_counts(spark, store)
    got = {(r.window_start - T0).seconds // 60: r["count"] for r in counts.collect()}
    assert got == {0: 2, 10: 3, 30: 1, 40: 1, 130: 1}
    assert sorted(r.offset for r in late.collect()) == [3, 6, 8]
    job = LateWindowCounts(*(tempfile.mkdtemp(prefix="late-", dir="/tmp") + "/x" for _ in range(2)), 600, 300)
    stream = read_topic(spark, store, RIDES, stream=True).withColumn("key", F.col("key").cast("string"))
    run_until_done(job.start(stream))
    assert [r.window_start for r in job.open_windows.latest(spark, job.checkpoint).collect()] == [T0 + dt.timedelta(minutes=130)]


@pytest.mark.parametrize("files", [None, 1])
def test_streamed_revenue_counts_resent_rides_once(spark, files):
    a, b = ride(), ride(amount=2)
    broken = [None, "{", ride(pickup="soon"), ride(location="7"), ride(location=None), ride(amount="2"), "[]"]
    batches = [
        [(RIDES, 0, 0, "k", a, 5), (RIDES, 0, 1, "k", a, 14), (RIDES, 0, 2, "k", b, 0), (RIDES, 0, 3, "k", None, 0)],
        # The copy at minute 0 arrives last but comes first, so the one at 5 is dropped and the one at 14 stays.
        [(RIDES, 0, 4, "k", a, 0), (RIDES, 1, 0, "k", a, 24), (RIDES, 1, 1, "k", a, 25)],
        [(RIDES, 0, 10 + i, "k", v, 100) for i, v in enumerate(broken)],
        [(RIDES, 0, 20, "k", b, 300), (RIDES, 0, 21, "other", b, 300)],
        [(RIDES, 0, 22, "k", b, 309), (RIDES, 0, 23, "k", a, 420)],
    ]
    zones = spark.createDataFrame([(7, "Q", "Astoria")], "LocationID int, Borough string, Zone string")
    table, bad = live.zone_revenue(spark, TopicStore(land(spark, batches), files_per_batch=files), zones)
    # Kept: a at 0, 14, 25 and 420; b at 0, 300 and, under another key, 300.
    assert [tuple(r)[1:5] + (float(r.revenue),) for r in table.collect()] == [(7, "Q", "Astoria", 7, 4 * 1.25 + 3 * 2)]
    assert sorted((r.partition, r.offset) for r in bad.collect()) == [(0, 3)] + [(0, 10 + i) for i in range(len(broken))]


@pytest.mark.parametrize("files", [None, 1])
def test_waiting_cabs_follow_both_tables(spark, files):
    batches = [
        [(RIDES, 0, 0, "7", ride(), 0), (RIDES, 0, 1, "8", ride(), 0), (PICKUPS, 0, 0, "9", "{}", 0), (RIDES, 0, 4, "5", None, 0)],
        [(PICKUPS, 0, 1, "7", '{"tpep_pickup_datetime": "2021-03-01 09:55:00"}', 0), (RIDES, 0, 2, "8", None, 0)],
        [(PICKUPS, 0, 2, "7", None, 0), (RIDES, 0, 3, "99", ride(dropoff="2021-03-01 08:00:00"), 0), (RIDES, 0, 3, "5", ride(), 0)],
    ]
    zones = spark.createDataFrame([(i, "Q") for i in (5, 7, 8, 9)], "LocationID int, Borough string")
    got = live.waiting_cabs(spark, TopicStore(land(spark, batches), files_per_batch=files), zones).collect()
    assert {tuple(r) for r in got} == {("Q", 2, 1, dt.datetime(2021, 3, 1, 9, 50)), (None, 1, 1, dt.datetime(2021, 3, 1, 8))}
