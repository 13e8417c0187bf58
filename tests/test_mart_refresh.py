"""Refreshing the stored revenue mart when monthly files arrive."""

import datetime as dt
import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.helpers import normalize
from tripflow import schemas
from tripflow.plans import mart_refresh, warehouse
from tripflow.sources.catalog import ensure_database


def _labelled(schema):
    return T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])


def _trip(day, amount, file, zone=1, vendor=1):
    # A made-up yellow trip for the test.
    return (vendor, day, day + dt.timedelta(minutes=5), 1, 1.0, 1, "N", zone, 2, 1, amount, 0.0, 0.5,
            0.0, 0.0, 0.3, amount + 0.8, 2.5, file)


def _files(folder):
    return {part: sorted(os.listdir(f"{folder}/{part}")) for part in os.listdir(folder) if "=" in part}


def test_refresh_rewrites_touched_months_only(spark, tmp_path):
    yellow = spark.createDataFrame([
        _trip(dt.datetime(2021, 1, 10), 10.0, "jan"),
        _trip(dt.datetime(2021, 2, 10), 20.0, "feb"),
        _trip(dt.datetime(2021, 3, 10), 30.0, "mar", zone=5),
        _trip(dt.datetime(2021, 3, 10), 35.0, "new", zone=3),  # takes the place of March's only trip
        _trip(dt.datetime(2021, 2, 28), 40.0, "new"),  # late
        _trip(dt.datetime(2021, 4, 1), 50.0, "new"),
        _trip(dt.datetime(2021, 6, 1), 60.0, "new", vendor=None),
    ], _labelled(schemas.YELLOW))
    green = spark.createDataFrame([], _labelled(schemas.GREEN))
    zones = spark.createDataFrame(  # zone 3 lies in no known borough
        [(1, "Queens", "A", "Boro Zone"), (2, "Bronx", "B", "Boro Zone"), (3, "Unknown", "C", "N/A"),
         (5, "Queens", "E", "Boro Zone")], schemas.ZONES)
    ensure_database(spark, "mart_refresh_test", f"{tmp_path}/db")
    table, arriving = "mart_refresh_test.mart", F.col("source_file") == "new"
    mart_refresh.store_mart(green, yellow.where(~arriving), zones, table)
    before = _files(f"{tmp_path}/db/mart")
    assert set(before) == {f"pickup_month=2021-0{m}" for m in (1, 2, 3)}

    want = warehouse.monthly_zone_revenue(warehouse.fact_trips(
        warehouse.stage_green(green), warehouse.stage_yellow(yellow), warehouse.dim_zones(zones)))
    for _ in range(2):
        mart = mart_refresh.refresh_mart(spark, table, green, yellow, zones, arriving)
        assert normalize(mart.drop("refreshed").collect()) == normalize(want.collect())
        months = mart.select(F.month("revenue_month"), "refreshed", "total_monthly_trips").collect()
        assert sorted(map(tuple, months)) == [(1, False, 1), (2, True, 2), (4, True, 1)]
    after = _files(f"{tmp_path}/db/mart")
    assert set(after) == {f"pickup_month=2021-0{m}" for m in (1, 2, 4)}
    assert after["pickup_month=2021-01"] == before["pickup_month=2021-01"]


def test_refresh_without_arriving_trips_changes_nothing(spark, tmp_path):
    yellow = spark.createDataFrame([_trip(dt.datetime(2021, 1, 10), 10.0, "jan")],
                                   _labelled(schemas.YELLOW))
    green = spark.createDataFrame([], _labelled(schemas.GREEN))
    zones = spark.createDataFrame([(1, "Queens", "A", "Boro Zone"), (2, "Bronx", "B", "Boro Zone")], schemas.ZONES)
    ensure_database(spark, "mart_quiet_test", f"{tmp_path}/db")
    mart_refresh.store_mart(green, yellow, zones, "mart_quiet_test.mart")
    before = _files(f"{tmp_path}/db/mart")
    mart = mart_refresh.refresh_mart(spark, "mart_quiet_test.mart", green, yellow, zones, F.lit(False))
    assert [r.refreshed for r in mart.collect()] == [False] and _files(f"{tmp_path}/db/mart") == before


def test_months_in_a_row_are_read_as_one_range(spark):
    days = spark.createDataFrame(
        [(dt.datetime(2020, 12, 31),), (dt.datetime(2021, 1, 1),), (dt.datetime(2021, 3, 1),), (None,)], "t timestamp")
    kept = days.where(mart_refresh.in_months("t", ["2020-11", "2020-12", "2021-01", "none"]))
    assert kept.count() == 3
    assert kept._jdf.queryExecution().optimizedPlan().toString().count(">=") == 1
