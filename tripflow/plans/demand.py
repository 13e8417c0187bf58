"""Reports on how trips move between zones: travel times, tips and revenue growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.joins import bounded_small
from tripflow.operators.relational import near_points
from tripflow.plans.warehouse import run_monthly_zone_revenue
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load


def travel_time_matrix(trips: DataFrame) -> DataFrame:
    """Trips, median and 90th-percentile duration per pickup and dropoff zone.

    The percentiles are exact and merge map-side as counts per duration.
    """
    micros = F.unix_micros("dropoff_datetime") - F.unix_micros("pickup_datetime")
    timed = trips.select("PULocationID", "DOLocationID", F.floor(micros / 1_000_000).alias("seconds"))
    return timed.where("seconds >= 1").groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        *(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY seconds)").cast("bigint").alias(name)
          for share, name in ((0.5, "median_seconds"), (0.9, "slow_seconds"))),
    )


def largest_tip_destinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup zone name, where the trip with the largest tip ended; ties go by name."""
    names = bounded_small(zones.select("LocationID", F.col("Zone").alias("name")))
    tipped = trips.where("tip_amount is not null").select("PULocationID", "DOLocationID", "tip_amount")
    for zone, location in (("pickup_zone", "PULocationID"), ("dropoff_zone", "DOLocationID")):
        tipped = tipped.join(names, tipped[location] == names["LocationID"], "left").select(
            *tipped.columns, F.coalesce("name", F.lit("Unknown")).alias(zone)
        )
    first = F.min(F.struct((-F.col("tip_amount")).alias("less"), "dropoff_zone"))
    return tipped.groupBy("pickup_zone").agg(first.alias("first")).select(
        "pickup_zone", "first.dropoff_zone", (-F.col("first.less")).alias("tip_amount")
    )


def zone_revenue_growth(revenue: DataFrame) -> DataFrame:
    """Each zone's monthly revenue beside that of the month before and of a year before."""
    amount = F.col("revenue_monthly_total_amount")
    months = F.year("revenue_month") * 12 + F.month("revenue_month")
    history = Window.partitionBy("revenue_zone", "service_type").orderBy(months)  # one row a month
    earlier = {
        name: F.first(amount).over(history.rangeBetween(-back, -back))
        for name, back in (("previous_month_amount", 1), ("previous_year_amount", 12))
    }

    def growth(name: str):
        before = F.col(name).cast("double")
        return F.when(before != 0, (amount.cast("double") - before) / before)

    return revenue.withColumns(earlier).select(
        "revenue_zone", "revenue_month", "service_type", amount,
        "previous_month_amount", growth("previous_month_amount").alias("month_growth"),
        "previous_year_amount", growth("previous_year_amount").alias("year_growth"),
    )


def run_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual and slow travel times of all high-volume for-hire trips."""
    return travel_time_matrix(load(spark, data_dir, "fhvhv_trips"))


def run_largest_tip_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination of the best-tipped green trip from each zone."""
    return largest_tip_destinations(load(spark, data_dir, "green_trips"), load(spark, data_dir, "taxi_zones"))


def run_zone_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of the revenue mart's rows."""
    return zone_revenue_growth(run_monthly_zone_revenue(spark, data_dir))


def airport_area_trips(trips: DataFrame, places: DataFrame, airports: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Trips picked up inside the box of ``radius_km`` round an airport, with its code.

    A trip's position is the middle of its pickup zone, so zones are placed first and trips
    then meet only the few zones near an airport.
    """
    near = near_points(places, airports.select("airport_code", "latitude", "longitude"), radius_km)
    return trips.select("hvfhs_license_num", "pickup_datetime", "PULocationID", "DOLocationID").join(
        bounded_small(near), F.col("PULocationID") == F.col("LocationID")
    ).drop("LocationID")


def run_airport_area_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume for-hire trips picked up within 5 km of an airport."""
    return airport_area_trips(*(load(spark, data_dir, name) for name in ("fhvhv_trips", "zone_points", "airports")))


def peak_trips(trips: DataFrame, group: str = "hvfhs_license_num") -> DataFrame:
    """Per group and day, the most trips under way at one moment and when that is first reached.

    Each trip counts from its pickup up to, but not including, its dropoff. Starts and ends are
    added up per day before any order matters, which gives the trips under way at midnight.
    Within a day they are summed per minute, then per instant of the minute, so no task orders
    a busy group's whole day.
    """
    valid = trips.where("dropoff_datetime > pickup_datetime")
    changes = valid.select(group, F.explode(F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("change")),
    )).alias("c")).groupBy(group, F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
    # A trip also touches the days it runs into, on which nothing may change.
    midnights = valid.select(group, F.explode(F.sequence(
        F.to_date("pickup_datetime"), F.to_date(F.col("dropoff_datetime") - F.expr("INTERVAL 1 MICROSECOND"))
    )).alias("day")).distinct().select(group, F.col("day").cast("timestamp").alias("at"), F.lit(0).alias("change"))
    instants = changes.union(midnights).groupBy(group, "at").agg(F.sum("change").alias("change")).withColumn(
        "minute", F.date_trunc("minute", "at")
    )
    instants = cut_lineage(instants, "trips_under_way")

    def before(order: str, *keys: str):
        return Window.partitionBy(group, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    minutes = instants.groupBy(group, "minute").agg(F.sum("change").alias("change")).withColumn("day", F.to_date("minute"))
    days = minutes.groupBy(group, "day").agg(F.sum("change").alias("change")).select(
        group, "day", F.coalesce(F.sum("change").over(before("day")), F.lit(0)).alias("from_days")
    )
    carried = minutes.join(days, [group, "day"]).select(
        group, "minute", "day",
        (F.col("from_days") + F.coalesce(F.sum("change").over(before("minute", "day")), F.lit(0))).alias("carried"),
    )
    upto = Window.partitionBy(group, "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    under_way = instants.join(carried, [group, "minute"]).select(
        group, "day", "at", (F.col("carried") + F.sum("change").over(upto)).alias("trips")
    )
    return under_way.groupBy(group, "day").agg(
        F.max(F.struct("trips", (-F.unix_micros("at")).alias("earliest"))).alias("peak")
    ).where("peak.trips > 0").select(
        group, "day", F.col("peak.trips").cast("bigint").alias("peak_trips"),
        F.timestamp_micros(-F.col("peak.earliest")).alias("peak_at"),
    )


def run_peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet that each high-volume licensee needed per day."""
    return peak_trips(load(spark, data_dir, "fhvhv_trips"))
