"""Lake loads, incremental ingest, upserts, partition expiry, database loads and the
physical plans the layout promises (partition pruning, pushed filters, broadcast)."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import sf_dir
from tripflow import schemas
from tripflow.plans import layout, warehouse
from tripflow.sources import catalog
from tripflow.sources.catalog import ensure_database, expire_partitions, upsert
from tripflow.sources.files import file_format, write_csv
from tripflow.sources.lake import backfill, ingest_new_files


def _yellow_row(day, amount):
    # A made-up yellow trip for the test.
    return (1, day, day + dt.timedelta(minutes=5), 1, 1.0, 1, "N", 1, 2, 1, amount, 0.0, 0.5,
            0.0, 0.0, 0.3, amount + 0.8, 2.5)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_backfill_rerun_keeps_one_copy_and_other_months(spark):
    root = tempfile.mkdtemp(prefix="lake-", dir="/tmp")
    src = os.path.join(root, "landing")
    jan = spark.createDataFrame([_yellow_row(dt.datetime(2021, 1, 10), 10.0)], schemas.YELLOW)
    # The February file holds one row dated in January.
    feb = spark.createDataFrame(
        [_yellow_row(dt.datetime(2021, 2, 3), 20.0), _yellow_row(dt.datetime(2021, 1, 31), 30.0)], schemas.YELLOW
    )
    write_csv(jan.repartition(1), f"{src}/yellow_tripdata_2021-01.csv.gz", compression="gzip")
    write_csv(feb.repartition(1), f"{src}/yellow_tripdata_2021-02.csv.gz", compression="gzip")
    jan_file = [f for f in os.listdir(f"{src}/yellow_tripdata_2021-01.csv.gz") if f.endswith(".gz")][0]
    feb_file = [f for f in os.listdir(f"{src}/yellow_tripdata_2021-02.csv.gz") if f.endswith(".gz")][0]
    os.rename(f"{src}/yellow_tripdata_2021-01.csv.gz/{jan_file}", f"{src}/yellow_tripdata_2021-01.csv.gz.part")
    os.rename(f"{src}/yellow_tripdata_2021-02.csv.gz/{feb_file}", f"{src}/yellow_tripdata_2021-02.csv.gz.part")
    jan_path, feb_path = f"{root}/yellow_tripdata_2021-01.csv.gz", f"{root}/yellow_tripdata_2021-02.csv.gz"
    os.rename(f"{src}/yellow_tripdata_2021-01.csv.gz.part", jan_path)
    os.rename(f"{src}/yellow_tripdata_2021-02.csv.gz.part", feb_path)
    lake = f"{root}/lake"
    backfill(spark, [jan_path, feb_path], lake, "yellow", schemas.YELLOW, [2021], [1, 2])
    first = sorted((r.month, r.fare_amount) for r in spark.read.parquet(lake).collect())
    backfill(spark, [feb_path], lake, "yellow", schemas.YELLOW, [2021], [2])
    again = sorted((r.month, r.fare_amount) for r in spark.read.parquet(lake).collect())
    assert first == again == [(1, 10.0), (2, 20.0), (2, 30.0)]


def test_files_other_than_text_or_parquet_are_refused():
    with pytest.raises(ValueError):
        file_format("/data/yellow_tripdata_2021-01.json")
    assert file_format("/data/x.csv.gz") == "csv" and file_format("/data/x.parquet") == "parquet"


def test_incremental_ingest_loads_each_file_once(spark):
    lake = tempfile.mkdtemp(prefix="incoming-", dir="/tmp")
    green = spark.read.parquet(f"{sf_dir('0.001')}/green_trips.parquet")
    files = sorted(r[0] for r in green.select("source_file").distinct().collect())
    first_batch = green.filter(F.col("source_file").isin(files[:3]))
    _, loaded = ingest_new_files(spark, first_batch, lake)
    assert sorted(loaded) == files[:3]
    out, loaded = ingest_new_files(spark, green, lake)
    assert sorted(loaded) == files[3:]
    out, loaded = ingest_new_files(spark, green, lake)
    assert loaded == [] and out.count() == green.count()


def test_upsert_rewrites_only_buckets_with_changed_rows(spark, tmp_path):
    ensure_database(spark, "upsert_test_db", f"{tmp_path}/db")
    columns = "id string, v int, m string, b int"
    spark.createDataFrame(
        [("a", 1, "2021-01", 0), ("b", 2, "2021-02", 0), ("d", None, "2021-02", 1), (None, 5, "2021-02", 2)], columns
    ).write.partitionBy("m", "b").saveAsTable("upsert_test_db.t")

    def files():
        return {os.path.relpath(f, f"{tmp_path}/db/t") for f in glob.glob(f"{tmp_path}/db/t/m=*/b=*/*.parquet")}

    before = files()
    # "d" comes as it is stored; "b" changes, "c" is new, and the row without a key is replaced.
    updates = spark.createDataFrame(
        [("b", 20, "2021-02", 0), ("c", 3, "2021-03", 0), ("d", None, "2021-02", 1), (None, 6, "2021-02", 2)], columns)
    merged = upsert(spark, "upsert_test_db.t", updates, ["id"], ["m", "b"])
    want = [("", 6), ("a", 1), ("b", 20), ("c", 3), ("d", None)]
    assert sorted((r.id or "", r.v) for r in merged.collect()) == want
    after = files()
    assert {os.path.dirname(f) for f in before & after} == {"m=2021-01/b=0", "m=2021-02/b=1"}
    again = upsert(spark, "upsert_test_db.t", updates, ["id"], ["m", "b"])
    assert sorted((r.id or "", r.v) for r in again.collect()) == want and files() == after


def test_upsert_stores_only_the_updates_besides_the_table(spark, tmp_path, monkeypatch):
    stored = []
    cut = catalog.cut_lineage
    monkeypatch.setattr(catalog, "cut_lineage", lambda df, job: stored.append(df) or cut(df, job))
    ensure_database(spark, "upsert_once_db", f"{tmp_path}/db")
    columns = "id string, v double, w string, m int"
    spark.createDataFrame(
        [("a", 0.0, None, 1), ("a", 1.0, "x", 1), ("b", float("nan"), None, 1), (None, None, None, 2), ("e", 1.0, "x", 2)], columns
    ).write.partitionBy("m").saveAsTable("upsert_once_db.t")
    # "a" stands twice in the table and one of its rows comes again; "b" and the row without a key
    # come as they are stored; "e" comes twice, changed in one column each.
    updates = [("a", -0.0, None, 1), ("b", float("nan"), None, 1), (None, None, None, 2), ("e", 2.0, "x", 2), ("e", 1.0, None, 2)]
    merged = catalog.upsert(spark, "upsert_once_db.t", spark.createDataFrame(updates, columns), ["id"], ["m"])
    assert sorted(map(str, map(tuple, merged.collect()))) == sorted(map(str, [
        ("a", 0.0, None, 1), ("a", 1.0, "x", 1), ("b", float("nan"), None, 1), (None, None, None, 2), ("e", 2.0, "x", 2), ("e", 1.0, None, 2),
    ]))
    assert len(stored) == 2
    none = catalog.upsert(spark, "upsert_once_db.t", spark.createDataFrame([], columns), ["id"], ["m"])
    assert none.count() == 6


def test_expired_partitions_leave_storage(spark):
    root = tempfile.mkdtemp(prefix="expire-", dir="/tmp")
    db = "expire_test_db"
    ensure_database(spark, db, f"{root}/{db}.db")
    spark.sql(f"DROP TABLE IF EXISTS {db}.t")
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1)), (2, dt.date(2021, 6, 1)), (3, dt.date(2030, 1, 1))], "v int, pickup_date date"
    )
    df.write.partitionBy("pickup_date").saveAsTable(f"{db}.t")
    dropped = expire_partitions(spark, f"{db}.t", "pickup_date", 365, "2021-12-31")
    assert dropped == ["2020-01-01"]
    assert not os.path.exists(f"{root}/{db}.db/t/pickup_date=2020-01-01")
    assert sorted(r.v for r in spark.table(f"{db}.t").collect()) == [2, 3]


def test_day_range_reads_only_matching_partitions(spark):
    db = f"plan_test_{os.getpid()}"
    ensure_database(spark, db, tempfile.mkdtemp(prefix="plan-", dir="/tmp") + f"/{db}.db")
    table = layout.build_partitioned_yellow(spark, sf_dir("0.001"), db)
    plan = _plan(layout.vendor_trips(spark, table, 1, "2020-06-01", "2020-06-30"))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    assert "PushedFilters: [IsNotNull(VendorID), EqualTo(VendorID,1)]" in plan


def test_day_partitions_are_written_once_until_the_trips_change(spark, tmp_path):
    trips = spark.read.parquet(f"{sf_dir('0.001')}/yellow_trips.parquet")
    trips.where("VendorID = 1").write.parquet(f"{tmp_path}/yellow_trips.parquet")
    first, again = (spark.table(layout.partitioned_yellow(spark, str(tmp_path))) for _ in range(2))
    assert sorted(first.inputFiles()) == sorted(again.inputFiles())
    assert first.count() == trips.where("VendorID = 1").count()
    plan = _plan(layout.distinct_vendors(spark, layout.partitioned_yellow(spark, str(tmp_path)), "2020-06-01", "2020-06-30"))
    assert "PartitionFilters: [isnotnull(pickup_date" in plan
    trips.where("VendorID = 2").write.mode("append").parquet(f"{tmp_path}/yellow_trips.parquet")
    changed = spark.table(layout.partitioned_yellow(spark, str(tmp_path)))
    assert changed.count() == trips.where("VendorID IN (1, 2)").count()
    assert not set(changed.inputFiles()) & set(first.inputFiles())


def test_fact_broadcasts_zones_and_stays_in_the_jvm(spark):
    plan = _plan(warehouse.run_monthly_zone_revenue(spark, sf_dir("0.001")))
    assert "BroadcastHashJoin" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_watched_landing_loads_new_files_once(spark):
    from tripflow.sources.lake import watch_landing
    from tripflow.streaming.sinks import run_until_done

    root = tempfile.mkdtemp(prefix="watch-", dir="/tmp")
    landing = f"{root}/landing"
    os.makedirs(landing)
    schema = spark.createDataFrame([], "a int, b string").schema
    with open(f"{landing}/green_tripdata_2021-01.csv", "w") as fh:
        fh.write("a,b\n1,x\n2,y\n")
    run_until_done(watch_landing(spark, landing, schema, f"{root}/lake", f"{root}/ckpt"))
    with open(f"{landing}/green_tripdata_2021-02.csv", "w") as fh:
        fh.write("a,b\n3,z\n")
    run_until_done(watch_landing(spark, landing, schema, f"{root}/lake", f"{root}/ckpt"))
    run_until_done(watch_landing(spark, landing, schema, f"{root}/lake", f"{root}/ckpt"))
    out = spark.read.parquet(f"{root}/lake")
    assert sorted((r.a, r.source_file) for r in out.collect()) == [
        (1, "green_tripdata_2021-01.csv"), (2, "green_tripdata_2021-01.csv"), (3, "green_tripdata_2021-02.csv")
    ]


def test_command_line_backfill(spark):
    from tripflow.cli import main

    root = tempfile.mkdtemp(prefix="cli-", dir="/tmp")
    src = f"{sf_dir('0.001')}/green_trips.parquet"
    assert main(["backfill", "--service", "green", "--years", "2021", "--months", "1", "2",
                 "--sources", src, "--lake", f"{root}/lake"]) == 0
    lake = spark.read.parquet(f"{root}/lake")
    green = spark.read.parquet(src)
    want = green.filter(F.col("source_file").isin("green_tripdata_2021-01.csv.gz", "green_tripdata_2021-02.csv.gz")).count()
    assert lake.count() == want and {r.month for r in lake.select("month").distinct().collect()} <= {1, 2}


def test_catalog_helpers(spark):
    from tripflow.sources.catalog import external_table, materialize, run_sql, scan_range

    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, s string")
    b = spark.createDataFrame([(2, 10.0)], "id int, v double")
    out = run_sql(spark, "WITH j AS (SELECT a.id, b.v FROM {a} a JOIN {b} b USING (id)) SELECT * FROM j ORDER BY 1", a=a, b=b)
    assert [tuple(r) for r in out.collect()] == [(2, 10.0)]
    assert materialize(a, "helper_view", "view").count() == 2
    assert materialize(a, "helper_inline", "inline") is a
    with pytest.raises(ValueError):
        scan_range(spark, "any_table", "pickup_date", None, "2021-01-01")
    root = tempfile.mkdtemp(prefix="ext-", dir="/tmp")
    a.write.parquet(f"{root}/one")
    a.write.parquet(f"{root}/two")
    both = external_table(spark, "helper_two_places", "parquet", [f"{root}/one", f"{root}/two"])
    assert both.count() == 4


def test_csv_conversion_and_sized_writes(spark):
    from tripflow.sources.files import csv_to_parquet, write_sized

    root = tempfile.mkdtemp(prefix="files-", dir="/tmp")
    with open(f"{root}/zones.csv", "w") as fh:
        # A made-up lookup file for the test.
        fh.write("LocationID,Borough,Zone,service_zone\n1,Queens,Airport,Airports\n2,Bronx,,Boro Zone\n")
    out = csv_to_parquet(spark, f"{root}/zones.csv", f"{root}/zones", schemas.ZONES)
    assert out.schema["LocationID"].dataType.simpleString() == "int"
    assert sorted((r.LocationID, r.Zone) for r in out.collect()) == [(1, "Airport"), (2, None)]
    with pytest.raises(ValueError):
        csv_to_parquet(spark, f"{root}/zones.json", f"{root}/other", schemas.ZONES)
    write_sized(spark.range(1000), f"{root}/sized", 20)
    assert len([f for f in os.listdir(f"{root}/sized") if f.endswith(".parquet")]) == 20


def test_time_grain_partitions_and_partition_keys(spark):
    from tripflow.sources.catalog import list_partitions, partition_key, partitioned_table

    root = tempfile.mkdtemp(prefix="grain-", dir="/tmp")
    db = f"grain_db_{os.getpid()}"
    ensure_database(spark, db, f"{root}/{db}.db")
    df = spark.createDataFrame(
        [(1, dt.datetime(2021, 1, 5, 10)), (2, dt.datetime(2021, 1, 20, 3)), (3, dt.datetime(2021, 2, 1, 0))],
        "v int, t timestamp",
    )
    partitioned_table(df, f"{db}.monthly", "t", grain="month", part_col="pickup_month")
    assert len(list_partitions(spark, f"{db}.monthly")) == 2
    keys = spark.createDataFrame([(1,), (10,), (11,), (265,)], "loc int").select(
        partition_key("range", "loc", start=1, step=10).alias("r"),
        partition_key("hash", "loc", buckets=16).alias("h"),
    ).collect()
    assert [r.r for r in keys] == [0, 0, 1, 26] and all(0 <= r.h < 16 for r in keys)
