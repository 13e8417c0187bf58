"""Keeps the stored revenue mart up to date as monthly trip files arrive.

Staging compares trips of one vendor and pickup time only, so the trips of a calendar month
decide that month's revenue alone. A refresh therefore recomputes the months in which arriving
trips were picked up and leaves the stored files of all other months as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.ordering import union_all
from tripflow.plans.warehouse import dim_zones, fact_trips, monthly_zone_revenue, stage_green, stage_yellow
from tripflow.session import run_dir
from tripflow.sources.catalog import drop_partitions, ensure_database, overwrite_partitions
from tripflow.sources.files import cut_lineage
from tripflow.sources.lake import file_month, file_year
from tripflow.sources.tables import load

PART = "pickup_month"
NO_TIME = "none"  # the part of trips without a pickup time
GREEN_PICKUP, YELLOW_PICKUP = "lpep_pickup_datetime", "tpep_pickup_datetime"


def _month(pickup: str) -> Column:
    return F.coalesce(F.date_format(pickup, "yyyy-MM"), F.lit(NO_TIME))


def touched_months(green: DataFrame, yellow: DataFrame) -> list[str]:
    """The pickup months of raw trips, whether or not staging keeps them.

    The list is bounded by the calendar, not by the number of trips.
    """
    months = union_all(green.select(_month(GREEN_PICKUP).alias(PART)), yellow.select(_month(YELLOW_PICKUP).alias(PART)))
    return sorted(r[0] for r in months.distinct().collect())


def in_months(pickup: str, months: list[str]) -> Column:
    """Whether a pickup lies in one of the months.

    Months in a row become one time range, which the Parquet reader compares with the
    statistics of each file, so files of other months are not read.
    """
    numbers = {int(m[:-3]) * 12 + int(m[-2:]) - 1 for m in months if m != NO_TIME}
    found = F.col(pickup).isNull() if NO_TIME in months else F.lit(False)
    firsts = sorted(n for n in numbers if n - 1 not in numbers)
    lasts = sorted(n for n in numbers if n + 1 not in numbers)
    for first, last in zip(firsts, lasts):
        start, end = (
            F.lit(f"{n // 12:04d}-{n % 12 + 1:02d}-01 00:00:00").cast("timestamp") for n in (first, last + 1)
        )
        found = found | ((F.col(pickup) >= start) & (F.col(pickup) < end))
    return found


def _revenue(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    mart = monthly_zone_revenue(fact_trips(stage_green(green), stage_yellow(yellow), dim_zones(zones)))
    return mart.withColumn(PART, _month("revenue_month"))


def store_mart(green: DataFrame, yellow: DataFrame, zones: DataFrame, table: str) -> None:
    """Build the revenue mart from raw trips and store it by month, replacing an earlier one."""
    _revenue(green, yellow, zones).repartition(PART).write.mode("overwrite").partitionBy(PART).saveAsTable(table)


def refresh_mart(spark: SparkSession, table: str, green: DataFrame, yellow: DataFrame, zones: DataFrame,
                 arriving: Column) -> DataFrame:
    """Bring the mart stored by ``store_mart`` up to date with arriving trips.

    ``green`` and ``yellow`` hold all raw trips, and ``arriving`` is true for the new ones. An
    arriving trip can take the place of an earlier one, so a touched month is recomputed from
    all its trips; a month that has no revenue any more is dropped. Repeating a refresh changes
    nothing, and so mends one that was broken off. Returns the mart, in which ``refreshed``
    marks the rows of touched months.
    """
    touched = touched_months(green.where(arriving), yellow.where(arriving))
    fresh = cut_lineage(
        _revenue(green.where(in_months(GREEN_PICKUP, touched)), yellow.where(in_months(YELLOW_PICKUP, touched)), zones),
        "mart_refresh",
    )
    overwrite_partitions(fresh.repartition(PART), table)
    left = {r[0] for r in fresh.select(PART).distinct().collect()}
    drop_partitions(spark, table, PART, [month for month in touched if month not in left])
    return spark.table(table).withColumn("refreshed", F.col(PART).isin(touched)).drop(PART)


def run_refresh_revenue_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The revenue mart of all files up to November 2021, refreshed with those of December."""
    green, yellow, zones = (load(spark, data_dir, name) for name in ("green_trips", "yellow_trips", "taxi_zones"))
    source = F.col("source_file")
    arriving = F.coalesce((file_year(source) == 2021) & (file_month(source) == 12), F.lit(False))
    database = f"tripflow_mart_{uuid.uuid4().hex[:12]}"
    ensure_database(spark, database, f"{run_dir(spark, 'warehouse')}/{database}.db")
    table = f"`{database}`.dm_monthly_zone_revenue"
    store_mart(green.where(~arriving), yellow.where(~arriving), zones, table)
    return refresh_mart(spark, table, green, yellow, zones, arriving)
