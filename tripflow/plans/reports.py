"""Batch reports over the trip feeds: revenue by time and place, busiest bases, routes,
rankings, daily statistics, service shares, missing-value profiles and load audits.

Every report is a lazy DataFrame. Zone names come from the fixed-size zone lookup, which
is broadcast after its size check; everything else is grouped with map-side partial
aggregation, so a hot pickup zone or base is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.text import base_code, label
from tripflow.functions.time import day_of, day_range, duration, time_bucket
from tripflow.operators.aggregates import approx_distinct, keyed_totals
from tripflow.operators.joins import align, bounded_small
from tripflow.operators.ordering import rank_by_count, top_k, union_common
from tripflow.operators.quality import load_audit, profile_missing
from tripflow.operators.relational import normalize_names
from tripflow.operators.udfs import score_batches
from tripflow.plans.warehouse import run_fact_trips
from tripflow.session import configure, run_dir
from tripflow.sources.files import write_sized
from tripflow.sources.tables import load

REVENUE_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def monthly_location_revenue(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Per pickup location id, month and service: eight revenue sums and two means.

    The two feeds are unioned on the columns they share, with no dedupe or zone filter.
    """
    trips = union_common(
        {"green": normalize_names(green), "yellow": normalize_names(yellow)}, "service_type"
    )
    sums = [
        F.sum(c).alias("revenue_monthly_fare" if c == "fare_amount" else f"revenue_monthly_{c}")
        for c in REVENUE_COLUMNS
    ]
    return trips.groupBy(
        F.col("PULocationID").alias("revenue_zone"),
        time_bucket("pickup_datetime", "month").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        F.avg("trip_distance").alias("avg_monthly_trip_distance"),
    )


def hourly_zone_revenue(trips: DataFrame, pickup_col: str, since: str) -> DataFrame:
    """``hour, zone, amount, number_records`` for pickups at or after ``since``."""
    return (
        trips.filter(F.col(pickup_col) >= F.to_timestamp(F.lit(since)))
        .groupBy(
            time_bucket(pickup_col, "hour").alias("hour"),
            F.col("PULocationID").alias("zone"),
        )
        .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records"))
    )


def compare_services(green: DataFrame, yellow: DataFrame, zones: DataFrame,
                     since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly revenue side by side (full outer), with zone attributes."""
    both = align(
        hourly_zone_revenue(green, "lpep_pickup_datetime", since),
        hourly_zone_revenue(yellow, "tpep_pickup_datetime", since),
        ["hour", "zone"],
        ("green_", "yellow_"),
    )
    lookup = bounded_small(
        zones.select(
            F.col("LocationID").alias("_loc"),
            F.col("Borough").alias("borough"),
            F.col("Zone").alias("zone_name"),
            "service_zone",
        )
    )
    return both.join(lookup, both["zone"] == lookup["_loc"], "inner").select(
        "hour", "zone", "green_amount", "green_number_records", "yellow_amount",
        "yellow_number_records", "borough", "zone_name", "service_zone",
    )


def trips_on_day(trips: DataFrame, day: str, pickup_col: str = "pickup_datetime",
                 dropoff_col: str = "dropoff_datetime") -> DataFrame:
    """Trips that started on ``day``, and those that also ended on it (half-open day)."""
    on_day = day_range(pickup_col, day, day)
    return trips.filter(on_day).agg(
        F.count(F.lit(1)).alias("started"),
        F.count_if(day_range(dropoff_col, day, day)).alias("started_and_ended"),
    ).select(F.to_date(F.lit(day)).alias("day"), "started", "started_and_ended")


def longest_trips(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup days whose longest trip lasted longest (ties: earlier day)."""
    per_day = trips.groupBy(day_of("pickup_datetime").alias("pickup_date")).agg(
        F.max(duration("pickup_datetime", "dropoff_datetime")).alias("max_duration_seconds")
    )
    return top_k(
        per_day.withColumn("max_duration_hours", F.col("max_duration_seconds") / 3600.0),
        [F.desc("max_duration_seconds"), F.asc("pickup_date")],
        k,
    )


def busiest_bases(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` dispatching bases with most trips (ties: base ascending)."""
    counts = trips.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, [F.desc("trips"), F.asc("dispatching_base_num")], k)


def _zone_names(zones: DataFrame, role: str) -> DataFrame:
    return bounded_small(
        zones.select(F.col("LocationID").alias(f"_{role}_id"), F.col("Zone").alias(f"{role}_zone"))
    )


def _with_zone_names(trips: DataFrame, zones: DataFrame, pu: str, do: str) -> DataFrame:
    pz, dz = _zone_names(zones, "pickup"), _zone_names(zones, "dropoff")
    return (
        trips.join(pz, trips[pu] == pz["_pickup_id"], "left")
        .join(dz, F.col(do) == dz["_dropoff_id"], "left")
    )


def popular_routes(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent ``pickup / dropoff`` zone-name pairs; a missing name makes
    the route NULL, and NULL routes form one group (ties: route ascending, NULL first)."""
    named = _with_zone_names(trips, zones, "PULocationID", "DOLocationID")
    counts = named.groupBy(
        label(["pickup_zone", "dropoff_zone"], " / ", nulls="null").alias("route")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, [F.desc("trips"), F.asc_nulls_first("route")], k)


def pickup_zone_ranking(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """``Zone, total_rides, ride_rank`` by pickup zone name; ties share a rank."""
    names = _zone_names(zones, "pickup")
    counts = (
        trips.join(names, trips["PULocationID"] == names["_pickup_id"], "left")
        .groupBy(F.col("pickup_zone").alias("Zone"))
        .agg(F.count(F.lit(1)).alias("total_rides"))
    )
    return rank_by_count(counts, "total_rides", "ride_rank")


def daily_dropoff_stats(trips: DataFrame) -> DataFrame:
    """Per pickup day and dropoff location: count, largest total amount, most passengers."""
    return trips.groupBy(
        day_of("tpep_pickup_datetime").alias("day"), "DOLocationID"
    ).agg(
        F.count(F.lit(1)).alias("count"),
        F.max("total_amount").alias("max_total_amount"),
        F.max("passenger_count").alias("max_passenger_count"),
    )


def peak_day(trips: DataFrame, month: str, measure: str,
             pickup_col: str = "tpep_pickup_datetime") -> DataFrame:
    """The pickup day of ``month`` (``YYYY-MM``) with the largest single ``measure``."""
    start = F.to_timestamp(F.lit(f"{month}-01"))
    end = F.add_months(F.to_date(F.lit(f"{month}-01")), 1).cast("timestamp")
    per_day = (
        trips.filter((F.col(pickup_col) >= start) & (F.col(pickup_col) < end))
        .groupBy(day_of(pickup_col).alias("day"))
        .agg(F.max(measure).cast("double").alias("max_value"))
        .filter(F.col("max_value").isNotNull())
    )
    return top_k(per_day, [F.desc("max_value"), F.asc("day")], 1)


def top_destination(trips: DataFrame, zones: DataFrame, origin: str, day: str) -> DataFrame:
    """For trips picked up in zone ``origin`` on ``day``, the dropoff zone with most trips."""
    origin_ids = bounded_small(
        zones.filter(F.col("Zone") == origin).select(F.col("LocationID").alias("_origin_id"))
    )
    dz = _zone_names(zones, "dropoff")
    picked = trips.filter(day_range("tpep_pickup_datetime", day, day)).join(
        origin_ids, F.col("PULocationID") == F.col("_origin_id"), "left_semi"
    )
    counts = (
        picked.join(dz, F.col("DOLocationID") == dz["_dropoff_id"], "left")
        .groupBy(F.coalesce("dropoff_zone", F.lit("Unknown")).alias("dropoff_zone"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return top_k(counts, [F.desc("trips"), F.asc("dropoff_zone")], 1)


def priciest_routes(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Routes (``pickup / dropoff``, missing names read ``Unknown``) by mean total amount."""
    named = _with_zone_names(trips, zones, "PULocationID", "DOLocationID")
    per_route = named.groupBy(
        label(["pickup_zone", "dropoff_zone"], " / ", nulls="unknown").alias("route")
    ).agg(F.avg("total_amount").alias("avg_total_amount"), F.count(F.lit(1)).alias("trips"))
    return top_k(per_route, [F.desc("avg_total_amount"), F.asc("route")], k)


def passenger_mix(trips: DataFrame, day: str, sizes, pickup_col: str = "lpep_pickup_datetime") -> DataFrame:
    """Trips on ``day`` per passenger count in ``sizes``; a size with no trips gives 0."""
    spark = trips.sparkSession
    wanted = spark.createDataFrame([(int(s),) for s in sizes], "passenger_count int")
    counts = (
        trips.filter(day_range(pickup_col, day, day) & F.col("passenger_count").isin(list(sizes)))
        .groupBy("passenger_count")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return wanted.join(counts, "passenger_count", "left").select(
        "passenger_count", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")
    )


def service_share(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per service in [start, end), the total, and each service's share."""
    counts = (
        fact.filter(
            (F.col("pickup_datetime") >= F.to_timestamp(F.lit(start)))
            & (F.col("pickup_datetime") < F.to_timestamp(F.lit(end)))
        )
        .groupBy("service_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    # One row per service: the total is a window over a handful of aggregated rows.
    total = F.sum("trips").over(Window.partitionBy()).cast("bigint")
    return counts.select(
        "service_type", "trips", total.alias("total_trips"), (F.col("trips") / total).alias("share")
    )


def daily_trips(fact: DataFrame, start: str, end: str) -> DataFrame:
    """Trips per pickup day and service, days in [start, end] inclusive."""
    return (
        fact.filter(day_range("pickup_datetime", start, end))
        .groupBy(day_of("pickup_datetime").alias("day"), "service_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def monthly_trips_by_year(fact: DataFrame, years) -> DataFrame:
    """Trips per calendar month, one column ``trips_<year>`` per listed year."""
    years = [int(y) for y in years]
    pivoted = (
        fact.filter(F.year("pickup_datetime").isin(years))
        .withColumn("_year", F.year("pickup_datetime"))
        .groupBy(F.month("pickup_datetime").alias("month"))
        .pivot("_year", years)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        F.col("month").cast("int").alias("month"),
        *[
            F.when(F.col(str(y)) > 0, F.col(str(y))).cast("bigint").alias(f"trips_{y}")
            for y in years
        ],
    )


def base_codes(trips: DataFrame) -> DataFrame:
    """Coded base id with pickup and dropoff dates and zones, one row per trip."""
    return trips.select(
        base_code("dispatching_base_num").alias("base_id"),
        day_of("pickup_datetime").alias("pickup_date"),
        day_of("dropoff_datetime").alias("dropoff_date"),
        "PULocationID",
        "DOLocationID",
    )


def five_times_distance(features):
    """The sample user model: trip duration predicted as five times the distance."""
    return features["trip_distance"] * 5.0


def predicted_duration(trips: DataFrame) -> DataFrame:
    """Score trips in Arrow batches with the user's pandas model."""
    cols = trips.select(
        "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance"
    )
    return score_batches(cols, five_times_distance, ["trip_distance"], "predicted_duration")


def missing_value_profile(trips: DataFrame) -> DataFrame:
    """Per monthly file: NULL, zero and present passenger counts, before and after cleaning."""
    return profile_missing(trips, ["source_file"], "passenger_count")


def file_period(source_file: str | Column) -> Column:
    """The ``YYYY-MM`` in a monthly file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.nullif(F.regexp_extract(c, r"(\d{4}-\d{2})", 1), F.lit(""))


def monthly_load_audit(trips: DataFrame) -> DataFrame:
    """Rows per monthly file period plus a NULL-period total row."""
    return load_audit(trips, file_period("source_file"))


def distinct_bases(trips: DataFrame, year: int) -> DataFrame:
    """Exact number of distinct dispatching bases among trips picked up in ``year``."""
    start = F.make_timestamp(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    end = F.make_timestamp(F.lit(year + 1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return trips.filter((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)).agg(
        F.count_distinct("dispatching_base_num").alias("bases")
    )


def approx_bases_per_month(trips: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct dispatching bases per pickup month (HyperLogLog++)."""
    monthly = trips.withColumn("pickup_month", time_bucket("pickup_datetime", "month"))
    return approx_distinct(monthly, "dispatching_base_num", ["pickup_month"], rsd, "bases_estimate")


def fhv_missing_locations(trips: DataFrame) -> DataFrame:
    """Trips with both, pickup or dropoff location missing, and all trips; one pass."""
    pu, do = F.col("PUlocationID").isNull(), F.col("DOlocationID").isNull()
    return trips.agg(
        F.count_if(pu & do).alias("both_missing"),
        F.count_if(pu).alias("pickup_missing"),
        F.count_if(do).alias("dropoff_missing"),
        F.count(F.lit(1)).alias("total"),
    )


def licensee_monthly_share(trips: DataFrame) -> DataFrame:
    """Per pickup month and high-volume licensee: trips and the licensee's share of the
    month's trips (a window over one row per month and licensee)."""
    counts = trips.groupBy(
        time_bucket("pickup_datetime", "month").alias("pickup_month"), "hvfhs_license_num"
    ).agg(F.count(F.lit(1)).alias("trips"))
    month_total = F.sum("trips").over(Window.partitionBy("pickup_month"))
    return counts.select(
        "pickup_month", "hvfhs_license_num", "trips", (F.col("trips") / month_total).alias("share")
    )


def timing_faults(trips: DataFrame, pickup_col: str, dropoff_col: str,
                  max_hours: int = 24) -> DataFrame:
    """Per monthly file: rows, trips ending at or before their start, trips longer than
    ``max_hours``, and pickups outside the file's own month; one pass."""
    seconds = duration(pickup_col, dropoff_col)
    file_month = file_period("source_file")
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(seconds <= 0).alias("non_positive_duration"),
        F.count_if(seconds > max_hours * 3600).alias("over_max_duration"),
        F.count_if(F.date_format(pickup_col, "yyyy-MM") != file_month).alias("pickup_outside_file_month"),
    )


def driver_pay_ratio(trips: DataFrame) -> DataFrame:
    """Per high-volume licensee and pickup month: summed driver pay over summed base
    passenger fare, and the mean tip."""
    return trips.groupBy(
        "hvfhs_license_num", time_bucket("pickup_datetime", "month").alias("pickup_month")
    ).agg(
        F.try_divide(F.sum("driver_pay"), F.sum("base_passenger_fare")).alias("pay_to_fare"),
        F.avg("tips").alias("avg_tip"),
        F.count(F.lit(1)).alias("trips"),
    )


def airport_zone_trips(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup month and service, trips picked up in an airport zone (service zone
    ``Airports``), their mean total amount and mean distance."""
    airports = bounded_small(
        zones.filter(F.col("service_zone") == "Airports").select(F.col("LocationID").alias("_airport"))
    )
    trips = union_common(
        {"green": normalize_names(green), "yellow": normalize_names(yellow)}, "service_type"
    )
    return (
        trips.join(airports, trips["PULocationID"] == airports["_airport"], "left_semi")
        .groupBy(time_bucket("pickup_datetime", "month").alias("pickup_month"), "service_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("total_amount").alias("avg_total_amount"),
            F.avg("trip_distance").alias("avg_trip_distance"),
        )
    )


def weekly_demand_profile(fact: DataFrame) -> DataFrame:
    """Trips per pickup borough, day of week (1 Sunday to 7 Saturday) and hour of day."""
    return fact.groupBy(
        "pickup_borough",
        F.dayofweek("pickup_datetime").alias("day_of_week"),
        F.hour("pickup_datetime").alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("trips"))


# Jobs over a data folder --------------------------------------------------------------


def run_monthly_location_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The submitted report, written as one Parquet file and read back."""
    configure(spark)
    out = f"{run_dir(spark, 'revenue_report')}/report"
    report = monthly_location_revenue(load(spark, data_dir, "green_trips"), load(spark, data_dir, "yellow_trips"))
    write_sized(report, out, 1)
    return spark.read.parquet(out)


def run_hourly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green hourly revenue since 2020, written as Parquet over 20 files and read back."""
    configure(spark)
    out = f"{run_dir(spark, 'hourly_revenue')}/green"
    report = hourly_zone_revenue(load(spark, data_dir, "green_trips"), "lpep_pickup_datetime", "2020-01-01 00:00:00")
    write_sized(report, out, 20)
    return spark.read.parquet(out)


def run_compare_services_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow hourly revenue since 2020, side by side, with zone attributes."""
    return compare_services(
        load(spark, data_dir, "green_trips"), load(spark, data_dir, "yellow_trips"),
        load(spark, data_dir, "taxi_zones"),
    )


def run_keyed_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green revenue and trip count per pickup hour and location since 2020."""
    green = load(spark, data_dir, "green_trips")
    return keyed_totals(
        green,
        {"hour": time_bucket("lpep_pickup_datetime", "hour"), "zone": F.col("PULocationID")},
        "total_amount",
        where=F.col("lpep_pickup_datetime") >= F.to_timestamp(F.lit("2020-01-01 00:00:00")),
    )


def run_trips_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips that started on 2021-02-15, and those that also ended on it."""
    return trips_on_day(load(spark, data_dir, "fhvhv_trips"), "2021-02-15")


def run_longest_trips_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pickup days with the longest high-volume trips."""
    return longest_trips(load(spark, data_dir, "fhvhv_trips"), 5)


def run_busiest_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five dispatching bases with the most high-volume trips."""
    return busiest_bases(load(spark, data_dir, "fhvhv_trips"), 5)


def run_popular_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent high-volume pickup / dropoff zone pairs."""
    return popular_routes(load(spark, data_dir, "fhvhv_trips"), load(spark, data_dir, "taxi_zones"), 5)


def run_pickup_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume pickup zone names ranked by trips."""
    return pickup_zone_ranking(load(spark, data_dir, "fhvhv_trips"), load(spark, data_dir, "taxi_zones"))


def run_daily_dropoff_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow trips per pickup day and dropoff location, with largest amount and party."""
    return daily_dropoff_stats(load(spark, data_dir, "yellow_trips"))


def run_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The January 2021 pickup day with the largest single yellow tip."""
    return peak_day(load(spark, data_dir, "yellow_trips"), "2021-01", "tip_amount")


def run_top_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent dropoff zone of yellow trips from Café Quarter on 2021-01-14."""
    return top_destination(
        load(spark, data_dir, "yellow_trips"), load(spark, data_dir, "taxi_zones"),
        "Café Quarter", "2021-01-14",
    )


def run_priciest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five yellow routes with the highest mean total amount."""
    return priciest_routes(load(spark, data_dir, "yellow_trips"), load(spark, data_dir, "taxi_zones"), 5)


def run_passenger_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips on 2021-01-01 with two and with three passengers."""
    return passenger_mix(load(spark, data_dir, "green_trips"), "2021-01-01", [2, 3])


def run_service_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's share of fact trips picked up in 2020 and 2021."""
    return service_share(run_fact_trips(spark, data_dir), "2020-01-01", "2022-01-01")


def run_daily_trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips per pickup day and service in 2020 and 2021."""
    return daily_trips(run_fact_trips(spark, data_dir), "2020-01-01", "2021-12-31")


def run_monthly_trips_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips per calendar month, one column for 2020 and one for 2021."""
    return monthly_trips_by_year(run_fact_trips(spark, data_dir), [2020, 2021])


def run_base_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded base ids with pickup and dropoff dates and zones of high-volume trips."""
    return base_codes(load(spark, data_dir, "fhvhv_trips"))


def run_predicted_duration_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips scored in batches by the five-times-distance duration model."""
    return predicted_duration(load(spark, data_dir, "green_trips"))


def run_missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and zero passenger counts per monthly yellow file."""
    return missing_value_profile(load(spark, data_dir, "yellow_trips"))


def run_monthly_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire rows per monthly file and the total."""
    return monthly_load_audit(load(spark, data_dir, "fhv_trips"))


def run_distinct_bases_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct dispatching bases among for-hire pickups of 2020."""
    return distinct_bases(load(spark, data_dir, "fhv_trips"), 2020)


def run_approx_distinct_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct dispatching bases per for-hire pickup month."""
    return approx_bases_per_month(load(spark, data_dir, "fhv_trips"))


def run_fhv_missing_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips missing pickup, dropoff or both locations."""
    return fhv_missing_locations(load(spark, data_dir, "fhv_trips"))


def run_licensee_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips and market share per licensee and pickup month."""
    return licensee_monthly_share(load(spark, data_dir, "fhvhv_trips"))


def run_yellow_timing_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timing faults per monthly yellow file."""
    return timing_faults(load(spark, data_dir, "yellow_trips"), "tpep_pickup_datetime", "tpep_dropoff_datetime")


def run_driver_pay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver pay over base fare and mean tip per high-volume licensee and month."""
    return driver_pay_ratio(load(spark, data_dir, "fhvhv_trips"))


def run_airport_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green and yellow trips from airport zones per pickup month and service."""
    return airport_zone_trips(
        load(spark, data_dir, "green_trips"), load(spark, data_dir, "yellow_trips"),
        load(spark, data_dir, "taxi_zones"),
    )


def run_weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact trips per pickup borough, weekday and hour."""
    return weekly_demand_profile(run_fact_trips(spark, data_dir))
