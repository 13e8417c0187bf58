"""Small hand-built cases for the relational operators and column functions."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.text import base_code, label, payment_description
from tripflow.operators.joins import align, not_in, with_zones
from tripflow.operators.ordering import dedupe, rank_by_count, union_common
from tripflow.operators.relational import (
    conform,
    drop_empty_trips,
    near_point,
    where_between,
)


def test_conform_reaches_int_through_decimal_and_keeps_cents(spark):
    df = spark.createDataFrame([("1.0", 1.55), ("x", None)], "a string, b double")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.DecimalType(18, 4))])
    rows = conform(df, schema).collect()
    assert rows[0]["a"] == 1 and rows[0]["b"] == Decimal("1.5500")
    assert rows[1]["a"] is None and rows[1]["b"] is None


def test_between_with_a_date_upper_bound_means_its_midnight(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 3, 31, 0, 0),), (dt.datetime(2019, 3, 31, 0, 1),)], "t timestamp"
    )
    out = where_between(df, "t", F.lit("2019-03-30").cast("timestamp"), F.lit("2019-03-31").cast("timestamp"))
    assert [r.t for r in out.collect()] == [dt.datetime(2019, 3, 31, 0, 0)]


def test_drop_empty_trips_keeps_unknown_counts(spark):
    df = spark.createDataFrame([(0,), (1,), (None,)], "passenger_count int")
    assert sorted(r[0] for r in drop_empty_trips(df).collect() if r[0] is not None) == [1]
    assert drop_empty_trips(df).count() == 2


def test_not_in_with_a_null_in_the_subquery_returns_nothing(spark):
    trips = spark.createDataFrame([(1,), (2,), (None,)], "id int")
    zones = spark.createDataFrame([(1,), (None,)], "zone int")
    assert not_in(trips, "id", zones, "zone").count() == 0
    zones_no_null = spark.createDataFrame([(1,)], "zone int")
    assert [r.id for r in not_in(trips, "id", zones_no_null, "zone").collect()] == [2]


def test_dedupe_survivor_does_not_depend_on_input_order(spark):
    rows = [(1, "k", 5, None), (1, "k", 5, 3.0), (1, "k", 4, 9.0)]
    for ordering in (rows, list(reversed(rows))):
        df = spark.createDataFrame(ordering, "v int, p string, loc int, fare double")
        out = dedupe(df, ["v", "p"], ["loc", "fare"]).collect()
        assert len(out) == 1 and out[0]["loc"] == 4 and out[0]["fare"] == 9.0
    nulls_first = spark.createDataFrame([(1, "k", 5, None), (1, "k", 5, 3.0)], "v int, p string, loc int, fare double")
    assert dedupe(nulls_first, ["v", "p"], ["loc", "fare"]).first()["fare"] is None


def test_rank_ties_share_a_rank_and_leave_gaps(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 5), ("c", 3)], "zone string, n long")
    ranks = {r.zone: r.rank for r in rank_by_count(counts, "n").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3}


def test_payment_descriptions(spark):
    df = spark.createDataFrame([(1,), (6,), (7,), (None,)], "p int")
    out = [r[0] for r in df.select(payment_description("p")).collect()]
    assert out == ["Credit card", "Voided trip", None, None]


def test_base_codes(spark):
    df = spark.createDataFrame(
        [("B02884",), ("B00021",), ("B00009",), ("B04097",), ("B73011",), ("B00010",), (None,)], "b string"
    )
    out = [r[0] for r in df.select(base_code("b")).collect()]
    assert out == ["s/b44", "s/015", "a/009", "e/1001", "a/11d33", "e/00a", None]


def test_labels_with_null_parts(spark):
    df = spark.createDataFrame([("A", None), ("A", "B")], "x string, y string")
    assert [r[0] for r in df.select(label(["x", "y"])).collect()] == [None, "A / B"]
    assert [r[0] for r in df.select(label(["x", "y"], nulls="unknown")).collect()] == ["A / Unknown", "A / B"]
    assert [r[0] for r in df.select(label(["x", "y"], nulls="empty")).collect()] == ["A / ", "A / B"]


def test_zone_join_drops_unknown_unmatched_and_null_ends(spark):
    trips = spark.createDataFrame([(1, 2), (1, 3), (1, 9), (None, 1), (1, 1)], "pu int, do int")
    zones = spark.createDataFrame(
        [(1, "Queens", "A"), (2, "Queens", "B"), (3, "Unknown", "NV")], "locationid int, borough string, zone string"
    )
    known = zones.filter(F.col("borough") != "Unknown")
    out = with_zones(trips, known, "pu", "do").collect()
    assert sorted((r.pu, r.do) for r in out) == [(1, 1), (1, 2)]


def test_align_keeps_one_sided_keys_with_nulls(spark):
    a = spark.createDataFrame([(1, 10.0)], "k int, amount double")
    b = spark.createDataFrame([(2, 5.0)], "k int, amount double")
    out = {r.k: (r.a_amount, r.b_amount) for r in align(a, b, ["k"], ("a_", "b_")).collect()}
    assert out == {1: (10.0, None), 2: (None, 5.0)}


def test_union_common_takes_shared_columns_in_first_order(spark):
    a = spark.createDataFrame([(1, 2, 3)], "x int, y int, only_a int")
    b = spark.createDataFrame([(4, 5)], "y int, x int")
    out = union_common({"a": a, "b": b}, "tag")
    assert out.columns == ["x", "y", "tag"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, "a"), (5, 4, "b")]


def test_near_point_box(spark):
    # Made-up positions round a point: one inside the 2 km box, one outside.
    df = spark.createDataFrame([(40.64, -73.78), (40.70, -73.78)], "lat double, lon double")
    out = near_point(df, "lat", "lon", 40.6413, -73.7781, 2.0).collect()
    assert [(r.lat, r.lon) for r in out] == [(40.64, -73.78)]


def test_base_codes(spark):
    bases = ["B02884", "B00009", "B04097", "B00001", "Bx", None]
    df = spark.createDataFrame([(b,) for b in bases], "b string").select(base_code("b").alias("code"))
    assert [r.code for r in df.collect()] == ["s/b44", "a/009", "e/1001", "e/001", None, None]


def test_row_function_sees_the_named_columns(spark):
    from tripflow.operators.udfs import apply_scalar

    df = spark.createDataFrame([("Astoria", 2), (None, 1)], "zone string, n int")
    out = apply_scalar(df, lambda n, zone: f"{zone or '?'}:{n * n}", ["n", "zone"], "string", "tag")
    assert [tuple(r) for r in out.collect()] == [("Astoria", 2, "Astoria:4"), (None, 1, "?:1")]


def test_version_conversion_sets_aside_records_that_do_not_fit(spark):
    from tripflow.functions.messages import convert_version

    v1 = spark.createDataFrame([("7", 1, 1.5), (" 7", 1, 1.5), ("x", 2, 2.0)], "vendor_id string, passenger_count int, trip_distance double")
    target = T.StructType([
        T.StructField("vendorId", T.IntegerType()), T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()), T.StructField("pu_location_id", T.LongType()),
    ])
    out = convert_version(v1, target, {"vendor_id": "vendorId"},
                          checks={"vendorId": F.col("vendor_id").rlike(r"^[+-]?[0-9]+$")}).collect()
    assert [(r.vendorId, r.pu_location_id, r.fits) for r in out] == [(7, None, True), (7, None, False), (None, None, False)]


def test_planted_faults_are_counted_exactly(spark):
    import pytest

    from tripflow.operators.quality import (
        DataTestFailure,
        accepted_check,
        check_accepted,
        check_not_null,
        check_relationship,
        check_unique,
        not_null_check,
        relationship_check,
        run_checks,
        unique_check,
        with_parent_flags,
    )

    # Made-up staged rows: one repeated id, one NULL id, one unknown zone, payment types 0 and 7.
    staged = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 0), (None, 99, 7), ("b", None, 7), ("c", 2, 2)],
        "tripid string, zone int, payment_type int",
    )
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    assert check_unique(staged, "tripid").count() == 1
    assert check_not_null(staged, "tripid").count() == 1
    assert check_relationship(staged, "zone", zones, "LocationID").count() == 1
    assert check_accepted(staged, "payment_type", range(1, 7)).count() == 2
    flagged = with_parent_flags(staged, zones, "LocationID", ["zone"])
    checks = [
        unique_check("m", staged, "tripid", "warn"),
        not_null_check("m", flagged, "tripid", "warn"),
        relationship_check("m", flagged, "zone", "warn"),
        accepted_check("m", flagged, "payment_type", range(1, 7), "warn"),
    ]
    report = {r.test: (r.failures, r.status) for r in run_checks(spark, checks).collect()}
    assert report == {"unique": (1, "warn"), "not_null": (1, "warn"), "relationships": (1, "warn"),
                      "accepted_values": (2, "warn")}
    with pytest.raises(DataTestFailure):
        run_checks(spark, [relationship_check("m", flagged, "zone", "error")])


def test_rank_matches_the_window_rank_on_many_groups(spark):
    from pyspark.sql import Window

    counts = spark.range(3000).select(F.col("id").alias("g"), (F.col("id") % 37).alias("n"))
    ours = {r.g: r.rank for r in rank_by_count(counts, "n").collect()}
    direct = {r.g: r.r for r in counts.withColumn("r", F.rank().over(Window.orderBy(F.desc("n")))).collect()}
    assert ours == direct
