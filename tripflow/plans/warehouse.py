"""The trip warehouse: staged feeds, zone dimension, trip fact, monthly revenue mart,
for-hire models, data tests and the ordered build of all of them.

Staging drops rows without a vendor, keeps one row per (vendor, pickup time), adds a
trip id and the payment description, and casts amounts to ``decimal(18,4)`` so cents
are exact. The fact keeps trips whose two ends lie in a known borough, and the mart
sums the charges per pickup zone name, month and service.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.text import payment_description, replace_text, trip_key
from tripflow.functions.time import time_bucket
from tripflow.operators.joins import with_zones
from tripflow.operators.ordering import dedupe
from tripflow.operators.quality import (
    raise_on_error,
    Check,
    accepted_check,
    check_freshness,
    not_null_check,
    relationship_check,
    run_checks,
    unique_check,
    with_parent_flags,
)
from tripflow.operators.relational import MONEY
from tripflow.session import configure, shared_root
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load

AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]


def _survivors(raw: DataFrame, pickup: str) -> DataFrame:
    """The raw rows that staging keeps: one per vendor and pickup time."""
    return dedupe(
        raw.filter(F.col("VendorID").isNotNull()),
        keys=["VendorID", pickup],
        order_by=["PULocationID", "DOLocationID", "fare_amount"]
        + [c for c in raw.columns if c not in ("VendorID", pickup, "PULocationID", "DOLocationID", "fare_amount")],
    )


def _stage(raw: DataFrame, prefix: str, trip_type, ehail_fee) -> DataFrame:
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"

    def money(c):
        return F.col(c).cast(MONEY)

    return _survivors(raw, pickup).select(
        trip_key("VendorID", pickup).alias("tripid"),
        F.col("VendorID").cast("int").alias("vendorid"),
        F.col("RatecodeID").cast("int").alias("ratecodeid"),
        F.col("PULocationID").cast("int").alias("pickup_locationid"),
        F.col("DOLocationID").cast("int").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        trip_type.cast("int").alias("trip_type"),
        money("fare_amount").alias("fare_amount"),
        money("extra").alias("extra"),
        money("mta_tax").alias("mta_tax"),
        money("tip_amount").alias("tip_amount"),
        money("tolls_amount").alias("tolls_amount"),
        ehail_fee.cast(MONEY).alias("ehail_fee"),
        money("improvement_surcharge").alias("improvement_surcharge"),
        money("total_amount").alias("total_amount"),
        F.col("payment_type").cast("int").alias("payment_type"),
        payment_description("payment_type").alias("payment_type_description"),
        money("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green(raw: DataFrame) -> DataFrame:
    """Staged green trips (22 columns)."""
    return _stage(raw, "lpep", F.col("trip_type"), F.col("ehail_fee"))


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Staged yellow trips: as green, with trip type 1 and an ehail fee of 0."""
    return _stage(raw, "tpep", F.lit(1), F.lit(0))


def dim_zones(lookup: DataFrame) -> DataFrame:
    """The zone lookup with ``Boro`` renamed to ``Green`` inside the service zone."""
    return lookup.select(
        F.col("LocationID").cast("int").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        replace_text("service_zone", "Boro", "Green").alias("service_zone"),
    )


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
]


def fact_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips tagged by service, with both ends in a known borough.

    ``zones`` is the zone dimension. It is filtered before the join and broadcast when
    its size check passes, so the fact side is never shuffled for the lookup.
    """
    trips = green.withColumn("service_type", F.lit("Green")).unionByName(
        yellow.withColumn("service_type", F.lit("Yellow"))
    )
    known = zones.filter(F.col("borough") != "Unknown")
    return with_zones(trips, known, "pickup_locationid", "dropoff_locationid", "inner").select(
        *FACT_COLUMNS
    )


def reconcile_load(raw: DataFrame, zones: DataFrame, pickup: str) -> DataFrame:
    """What became of each monthly file's rows on their way into the trip fact.

    Every raw row counts once: without a vendor, a repeat of a staged row, staged but with
    an end outside the known boroughs, or in the fact.
    """
    amount = F.col("total_amount").cast(MONEY)
    known = zones.filter(F.col("borough") != "Unknown")
    staged = with_zones(_survivors(raw, pickup), known, "PULocationID", "DOLocationID", "left")
    in_fact = F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()
    kept = staged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged_rows"), F.count_if(in_fact).alias("loaded_rows"),
        F.sum(F.when(in_fact, amount)).alias("loaded_amount"),
    )
    files = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("VendorID").isNull()).alias("no_vendor_rows"),
        F.sum(amount).alias("raw_amount"),
    )
    staged_rows, fact_rows = (F.coalesce(c, F.lit(0)) for c in ("staged_rows", "loaded_rows"))
    return files.join(kept, "source_file", "left").select(
        "source_file", "raw_rows", "no_vendor_rows",
        (F.col("raw_rows") - F.col("no_vendor_rows") - staged_rows).alias("repeat_rows"),
        (staged_rows - fact_rows).alias("unknown_zone_rows"), fact_rows.alias("fact_rows"),
        *(F.coalesce(a, F.lit(0)).cast("decimal(28,4)").alias(name)
          for a, name in (("raw_amount", "raw_total_amount"), ("loaded_amount", "fact_total_amount"))),
    )


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, month and service: nine charge sums, trip count, two means."""
    sums = [
        F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in AMOUNTS + ["congestion_surcharge"]
    ]
    return fact.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        time_bucket("pickup_datetime", "month").alias("revenue_month"),
        F.col("service_type"),
    ).agg(
        *sums,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        F.try_divide(F.sum("trip_distance").cast("double"), F.count("trip_distance")).alias(
            "avg_monthly_trip_distance"
        ),
    )


def stage_fhv(raw: DataFrame, year: int = 2020) -> DataFrame:
    """Typed, renamed for-hire trips picked up in ``year``; no dedupe, nothing else dropped."""
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return raw.filter((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)).select(
        "dispatching_base_num",
        "pickup_datetime",
        "dropoff_datetime",
        F.col("PUlocationID").cast("int").alias("pickup_locationid"),
        F.col("DOlocationID").cast("int").alias("dropoff_locationid"),
        F.col("SR_Flag").alias("sr_flag"),
        "affiliated_base_number",
    )


def fact_fhv_trips(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with both ends in a known borough, tagged ``FHV``."""
    known = zones.filter(F.col("borough") != "Unknown")
    return with_zones(
        fhv.withColumn("service_type", F.lit("FHV")), known,
        "pickup_locationid", "dropoff_locationid", "inner",
    ).select(
        "dispatching_base_num", "service_type", "pickup_datetime", "dropoff_datetime",
        "pickup_locationid", "pickup_borough", "pickup_zone", "dropoff_locationid",
        "dropoff_borough", "dropoff_zone", "sr_flag", "affiliated_base_number",
    )


def data_test_checks(stg_green: DataFrame, stg_yellow: DataFrame, zones: DataFrame,
                     mart: DataFrame) -> list[Check]:
    """The warehouse's eleven data tests: five per staged model and one on the mart.

    Per staged model, the NULL, relationship and accepted-value tests share one pass over
    the model joined to the zone keys; uniqueness needs its own grouping.
    """
    checks = []
    for model, df in (("stg_green_tripdata", stg_green), ("stg_yellow_tripdata", stg_yellow)):
        flagged = with_parent_flags(df, zones, "LocationID", ["pickup_locationid", "dropoff_locationid"])
        checks += [
            unique_check(model, df, "tripid", "warn"),
            not_null_check(model, flagged, "tripid", "warn"),
            relationship_check(model, flagged, "pickup_locationid", "warn"),
            relationship_check(model, flagged, "dropoff_locationid", "error"),
            accepted_check(model, flagged, "payment_type", range(1, 7), "warn"),
        ]
    checks.append(not_null_check("dm_monthly_zone_revenue", mart, "revenue_monthly_total_amount", "error"))
    return checks


def build_warehouse(spark: SparkSession, green_raw: DataFrame, yellow_raw: DataFrame,
                    zone_lookup: DataFrame, database: str, location: str,
                    fail_on_error: bool = True) -> tuple[DataFrame, DataFrame]:
    """Build every model in dependency order, then run the data tests.

    The zone seed, ``dim_zones``, ``fact_trips`` and ``dm_monthly_zone_revenue`` are
    written as tables of ``database`` (stored under ``location``) and replaced on a rerun,
    and so is the report of the data tests, ``data_test_report``. The staged models are views
    of rows that are staged once. Returns (mart table, data-test report).
    """
    configure(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    seed = zone_lookup.select(
        F.col("LocationID").cast("int").alias("LocationID"), "Borough", "Zone", "service_zone"
    )
    seed.write.mode("overwrite").saveAsTable(f"`{database}`.taxi_zone_lookup")
    seed_table = spark.table(f"`{database}`.taxi_zone_lookup")

    cut_lineage(stage_green(green_raw), "staged_green").createOrReplaceTempView("stg_green_tripdata")
    cut_lineage(stage_yellow(yellow_raw), "staged_yellow").createOrReplaceTempView("stg_yellow_tripdata")
    dim_zones(seed_table).write.mode("overwrite").saveAsTable(f"`{database}`.dim_zones")
    fact_trips(
        spark.table("stg_green_tripdata"),
        spark.table("stg_yellow_tripdata"),
        spark.table(f"`{database}`.dim_zones"),
    ).write.mode("overwrite").saveAsTable(f"`{database}`.fact_trips")
    monthly_zone_revenue(spark.table(f"`{database}`.fact_trips")).write.mode(
        "overwrite"
    ).saveAsTable(f"`{database}`.dm_monthly_zone_revenue")
    mart = spark.table(f"`{database}`.dm_monthly_zone_revenue")
    report = run_checks(
        spark,
        data_test_checks(
            spark.table("stg_green_tripdata"), spark.table("stg_yellow_tripdata"), seed_table, mart
        ),
        fail_on_error=False,
    )
    report.write.mode("overwrite").saveAsTable(f"`{database}`.data_test_report")
    report = spark.table(f"`{database}`.data_test_report")
    if fail_on_error:
        raise_on_error(report)
    return mart, report


# Jobs over a data folder --------------------------------------------------------------


def run_stage_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips: vendor present, one row per vendor and pickup time, typed."""
    return stage_green(load(spark, data_dir, "green_trips"))


def run_stage_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips, in the same 22 columns as green ones."""
    return stage_yellow(load(spark, data_dir, "yellow_trips"))


def run_reconcile_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service and monthly file, the raw trips loaded into the fact or dropped, and why."""
    zones = dim_zones(load(spark, data_dir, "taxi_zones"))
    green = reconcile_load(load(spark, data_dir, "green_trips"), zones, "lpep_pickup_datetime")
    yellow = reconcile_load(load(spark, data_dir, "yellow_trips"), zones, "tpep_pickup_datetime")
    return green.select(F.lit("Green").alias("service_type"), "*").unionByName(
        yellow.select(F.lit("Yellow").alias("service_type"), "*")
    )


def run_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone dimension built from the zone lookup."""
    return dim_zones(load(spark, data_dir, "taxi_zones"))


def run_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact over freshly staged green and yellow trips."""
    return fact_trips(
        run_stage_green_trips(spark, data_dir),
        run_stage_yellow_trips(spark, data_dir),
        run_dim_zones(spark, data_dir),
    )


def run_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly revenue mart per pickup zone name, month and service."""
    return monthly_zone_revenue(run_fact_trips(spark, data_dir))


def run_stage_fhv_trips(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Staged for-hire trips picked up in ``year``."""
    return stage_fhv(load(spark, data_dir, "fhv_trips"), year)


def run_fact_fhv_trips(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """For-hire trips of ``year`` with both zones known."""
    return fact_fhv_trips(run_stage_fhv_trips(spark, data_dir, year), run_dim_zones(spark, data_dir))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven data tests over freshly staged models; raises if an error test fails.

    Each staged model is written once to the shared folder, so its checks read the
    stored rows instead of repeating the dedupe.
    """
    configure(spark)
    green = cut_lineage(run_stage_green_trips(spark, data_dir), "staged_green")
    yellow = cut_lineage(run_stage_yellow_trips(spark, data_dir), "staged_yellow")
    zones = load(spark, data_dir, "taxi_zones")
    fact = fact_trips(green, yellow, dim_zones(zones))
    mart = monthly_zone_revenue(fact)
    return run_checks(spark, data_test_checks(green, yellow, zones, mart), fail_on_error=True)


FRESHNESS_AS_OF = "2022-01-01 00:00:00"
FRESHNESS_LIMIT_SECONDS = 6 * 3600


def source_freshness(green_raw: DataFrame, yellow_raw: DataFrame, as_of: str,
                     max_age_seconds: int = FRESHNESS_LIMIT_SECONDS) -> DataFrame:
    """Per raw feed: the newest load at or before ``as_of`` and whether it is stale.

    The feeds record no load time, so the pickup time stands in for it.
    """
    return check_freshness(green_raw, "lpep_pickup_datetime", as_of, max_age_seconds, "green_tripdata").unionByName(
        check_freshness(yellow_raw, "tpep_pickup_datetime", as_of, max_age_seconds, "yellow_tripdata")
    )


def run_check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshness of the green and yellow feeds at the fixed check time."""
    return source_freshness(
        load(spark, data_dir, "green_trips"), load(spark, data_dir, "yellow_trips"), FRESHNESS_AS_OF
    )


def run_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse into a fresh database under the shared root; return the mart."""
    database = f"tripflow_wh_{uuid.uuid4().hex[:12]}"
    location = f"{shared_root(spark)}/tripflow/warehouse/{database}.db"
    mart, _ = build_warehouse(
        spark,
        load(spark, data_dir, "green_trips"),
        load(spark, data_dir, "yellow_trips"),
        load(spark, data_dir, "taxi_zones"),
        database,
        location,
    )
    return mart
