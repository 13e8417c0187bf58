"""Table layout jobs: external and day-partitioned, vendor-clustered trip tables, pruned
range scans, partition statistics and expiry, range/hash partitioned copies, deletes,
upserts and table descriptions.

The day-partitioned table is range-partitioned on (day, vendor, pickup time) before it
is written, so each file covers a narrow vendor range inside its day (Parquet min/max
statistics then skip other vendors' blocks) and a very busy day is still written by
many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators.joins import not_in
from tripflow.plans.warehouse import stage_yellow
from tripflow.session import configure, run_dir
from tripflow.sources.catalog import (
    clustered,
    clustered_table,
    delete_where,
    describe_tables,
    ensure_database,
    expire_partitions,
    external_table,
    partition_key,
    partition_stats,
    register_partitioned,
    scan_range,
    upsert,
)
from tripflow.sources.lake import file_month, file_year
from tripflow.sources.tables import ALL_TABLES, load, table_path
from tripflow.sources.versions import derived

YELLOW_COLUMNS = [f.name for f in schemas.YELLOW.fields]
PARTITIONED_NAME = "yellow_tripdata_partitioned"
# Partition column, order inside a partition, and what splits a busy day further.
DAY_LAYOUT = ("pickup_date", ["VendorID"], ["tpep_pickup_datetime"])


def _fresh_database(spark: SparkSession, kind: str) -> str:
    name = f"tripflow_{kind}_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, name, f"{run_dir(spark, 'warehouse')}/{name}.db")
    return name


def _with_day(raw: DataFrame) -> DataFrame:
    return raw.select(*YELLOW_COLUMNS).withColumn("pickup_date", F.to_date("tpep_pickup_datetime"))


def build_partitioned_yellow(spark: SparkSession, data_dir: str, database: str) -> str:
    """Register the raw yellow files as an external table, then build the table
    partitioned by pickup day and ordered by vendor within each partition."""
    raw = external_table(
        spark, f"`{database}`.yellow_tripdata_external", "parquet", [table_path(data_dir, "yellow_trips")]
    )
    name = f"`{database}`.{PARTITIONED_NAME}"
    clustered_table(_with_day(raw), name, *DAY_LAYOUT)
    return name


def partitioned_yellow(spark: SparkSession, data_dir: str) -> str:
    """The day-partitioned table for reading: its files are written once and serve every job
    until the raw trips change."""
    source = table_path(data_dir, "yellow_trips")

    def write(path: str) -> None:
        clustered(_with_day(spark.read.parquet(source)), *DAY_LAYOUT).write.partitionBy("pickup_date").parquet(path)

    path = derived(spark, "yellow_by_day", source, write)
    name = f"`{_fresh_database(spark, 'part')}`.{PARTITIONED_NAME}"
    register_partitioned(spark, name, path)
    return name


def distinct_vendors(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """Distinct vendors with pickups on days in [start, end], scanning only those days."""
    return scan_range(spark, table, "pickup_date", start, end).select("VendorID").distinct()


def vendor_trips(spark: SparkSession, table: str, vendor: int, start: str, end: str) -> DataFrame:
    """One vendor's trips on days in [start, end]; the vendor filter reaches the Parquet
    reader, which skips row groups whose vendor range excludes it."""
    return (
        scan_range(spark, table, "pickup_date", start, end)
        .filter(F.col("VendorID") == vendor)
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def range_and_bucket(trips: DataFrame, path: str, start: int = 1, step: int = 10,
                     buckets: int = 16) -> DataFrame:
    """Write trips partitioned by an integer range of pickup location and a hash bucket of
    dropoff location; returns the written table."""
    laid = trips.select(
        "VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount",
        partition_key("range", "PULocationID", start=start, step=step).alias("pu_range"),
        partition_key("hash", "DOLocationID", buckets=buckets).alias("do_bucket"),
    )
    laid.repartitionByRange("pu_range", "do_bucket", "tpep_pickup_datetime").write.partitionBy(
        "pu_range", "do_bucket"
    ).parquet(path)
    back = trips.sparkSession.read.parquet(path)
    return back.select(
        "VendorID", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount",
        F.col("pu_range").cast("int"), F.col("do_bucket").cast("int"),
    )


# Jobs over a data folder --------------------------------------------------------------


def run_partitioned_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day-partitioned, vendor-ordered yellow table."""
    configure(spark)
    return spark.table(build_partitioned_yellow(spark, data_dir, _fresh_database(spark, "part")))


def run_distinct_vendors_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct yellow vendors in June 2020, from June's partitions only."""
    configure(spark)
    table = partitioned_yellow(spark, data_dir)
    return distinct_vendors(spark, table, "2020-06-01", "2020-06-30")


def run_vendor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor 1's yellow trips from June 2020 to December 2021."""
    configure(spark)
    table = partitioned_yellow(spark, data_dir)
    return vendor_trips(spark, table, 1, "2020-06-01", "2021-12-31")


def run_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per day partition of the yellow table, largest first."""
    configure(spark)
    table = partitioned_yellow(spark, data_dir)
    return partition_stats(spark, table, "pickup_date", PARTITIONED_NAME)


def run_expire_old_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yellow table after dropping days older than a year before 2021-12-31."""
    configure(spark)
    table = build_partitioned_yellow(spark, data_dir, _fresh_database(spark, "part"))
    expire_partitions(spark, table, "pickup_date", 365, "2021-12-31")
    return spark.table(table)


def run_bucketed_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips written by pickup-location range and dropoff hash bucket."""
    configure(spark)
    return range_and_bucket(load(spark, data_dir, "yellow_trips"), f"{run_dir(spark, 'bucketed')}/trips")


def run_delete_zone_then_find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips whose pickup zone is NOT IN the lookup once zone 142 is deleted."""
    configure(spark)
    database = _fresh_database(spark, "zones")
    table = f"`{database}`.taxi_zones"
    load(spark, data_dir, "taxi_zones").write.saveAsTable(table)
    zones = delete_where(spark, table, F.col("LocationID") == 142, run_dir(spark, "staging"))
    return not_in(load(spark, data_dir, "yellow_trips"), "PULocationID", zones, "LocationID").select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID"
    )


def _file_month_index(col: str = "source_file"):
    return file_year(F.col(col)) * 12 + file_month(F.col(col))


def run_upsert_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips to June 2021 merged with staged trips from June 2021 on."""
    configure(spark)
    yellow = load(spark, data_dir, "yellow_trips")
    june = 2021 * 12 + 6
    parts = {
        "pickup_month": F.date_format("pickup_datetime", "yyyy-MM"),
        "trip_bucket": partition_key("hash", "tripid", buckets=4),
    }
    target, updates = (
        stage_yellow(yellow.filter(files)).withColumns(parts)
        for files in (_file_month_index() <= june, _file_month_index() >= june)
    )
    table = f"`{_fresh_database(spark, 'staged')}`.stg_yellow_tripdata"
    target.hint("rebalance", *map(F.col, parts)).write.partitionBy(*parts).saveAsTable(table)
    return upsert(spark, table, updates, ["tripid"], list(parts)).drop(*parts)


def run_describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row counts of the six landed tables."""
    configure(spark)
    database = _fresh_database(spark, "described")
    for name in ALL_TABLES:
        external_table(spark, f"`{database}`.{name}", "parquet", [table_path(data_dir, name)])
    return describe_tables(spark, database)
