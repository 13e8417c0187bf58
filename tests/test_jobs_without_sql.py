"""Jobs whose result SQL cannot state: checked against brute force, exact round trips,
stated tolerances or an independent least-squares fit."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import odd_dir, sf_dir
from tripflow import schemas
from tripflow.plans import layout, reports, rides


@pytest.fixture(scope="module")
def data():
    return odd_dir()


def test_resent_rides_match_brute_force(spark, data):
    got = {(r.partition, r.offset) for r in rides.run_dedupe_resent_rides(spark, data).collect()}
    msgs = spark.read.parquet(f"{data}/ride_messages.parquet").filter("topic = 'rides' AND value IS NOT NULL")
    groups = {}
    for r in msgs.collect():
        groups.setdefault((bytes(r.key), bytes(r.value)), []).append(r)
    want = set()
    for rows in groups.values():
        last = None
        for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
            if last is None or (r.timestamp - last).total_seconds() > 600:
                want.add((r.partition, r.offset))
                last = r.timestamp
    assert got == want


def test_published_rides_decode_back_to_their_rows(spark, data):
    out = rides.run_publish_rides(spark, data)
    decoded = out.select(
        "key", F.from_json("value", schemas.YELLOW, {"timestampFormat": "yyyy-MM-dd HH:mm:ss"}).alias("r")
    ).select("key", "r.*")
    source = spark.read.parquet(f"{data}/yellow_trips.parquet").filter(
        F.col("source_file") == "yellow_tripdata_2021-01.csv.gz"
    ).drop("source_file")
    assert decoded.drop("key").exceptAll(source).count() == 0
    assert source.exceptAll(decoded.drop("key")).count() == 0
    assert decoded.filter(F.col("key") != F.col("DOLocationID").cast("string")).count() == 0
    first = json.loads(out.first().value)
    assert list(first) == [f.name for f in schemas.YELLOW.fields]


def test_approximate_bases_within_ten_percent(spark):
    d = sf_dir("0.01")
    est = {r.pickup_month: r.bases_estimate for r in reports.run_approx_distinct_bases(spark, d).collect()}
    fhv = spark.read.parquet(f"{d}/fhv_trips.parquet")
    exact = fhv.groupBy(F.date_trunc("month", "pickup_datetime").alias("m")).agg(
        F.count_distinct("dispatching_base_num").alias("n")
    )
    for r in exact.collect():
        assert abs(est[r.m] - r.n) <= 0.1 * r.n


def test_range_and_bucket_layout(spark, data):
    out = layout.run_bucketed_trip_table(spark, data)
    assert out.count() == spark.read.parquet(f"{data}/yellow_trips.parquet").count()
    assert out.filter(F.col("pu_range") != F.floor((F.col("PULocationID") - 1) / 10)).count() == 0
    per_key = out.groupBy("DOLocationID").agg(F.count_distinct("do_bucket").alias("b"), F.max("do_bucket").alias("mx"))
    assert per_key.filter((F.col("b") != 1) | (F.col("mx") >= 16)).count() == 0


def test_describe_tables_lists_columns_and_counts(spark, data):
    out = layout.run_describe_tables(spark, data)
    rows = {(r.table_name, r.column_name): r for r in out.collect()}
    assert rows[("taxi_zones", "LocationID")].data_type == "int"
    assert rows[("ride_messages", "key")].data_type == "binary"
    assert rows[("yellow_trips", "VendorID")].ordinal == 1
    assert rows[("taxi_zones", "Zone")].row_count == spark.read.parquet(f"{data}/taxi_zones.parquet").count()
