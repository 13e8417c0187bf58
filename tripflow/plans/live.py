"""Stream jobs whose tables stay right as rides arrive late, again or out of order.

Each takes a topic store, works in a fresh folder of the shared root and returns its table
after the last message. The result never depends on how the topics are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.messages import field, is_object, json_variant, parse_ride, text
from tripflow.functions.time import parse_timestamp
from tripflow.operators.joins import bounded_small
from tripflow.plans.rides import message_store
from tripflow.session import configure, run_dir
from tripflow.sources.tables import load
from tripflow.sources.topics import TopicStore, last_per_key, publish_stream, read_published, read_topic
from tripflow.streaming.lateness import LateWindowCounts
from tripflow.streaming.resent import OnceOnly, content_digest
from tripflow.streaming.sinks import run_until_done
from tripflow.streaming.snapshots import Snapshots
from tripflow.streaming.tables import CurrentValues
from tripflow.streaming.transforms import running_count

# Messages come up to 90 minutes late.
LONGEST_DELAY = 2 * 3600
RESENT_WITHIN = 600
MONEY = "decimal(18,4)"
REVENUE = "hour_start timestamp, PULocationID int, rides bigint, revenue decimal(28,4)"


def count_new_rides(spark: SparkSession, store: TopicStore, folder: str) -> DataFrame:
    """Rides per vendor among messages that arrive after the job's first start.

    ``folder`` keeps the job's start positions, progress and results, so calling it again
    goes on from there. The first call only notes where the topic ends.
    """
    new = parse_ride(read_topic(spark, store, "rides", stream=True, starting="latest", positions=f"{folder}/positions"))
    counts = running_count(new.filter("is_ride and vendor_id is not null"), ["vendor_id"])
    out = counts.select(F.col("vendor_id").alias("key"), F.col("count").cast("string").alias("value"), "vendor_id", "count")
    run_until_done(publish_stream(out, f"{folder}/topics", "new_rides", f"{folder}/checkpoint", output_mode="update"))
    return last_per_key(read_published(spark, f"{folder}/topics", "new_rides"), ["vendor_id"], ["batch_id"]).select(
        "vendor_id", "count"
    )


def late_window_counts(spark: SparkSession, store: TopicStore) -> tuple[DataFrame, DataFrame]:
    """(rides per key in 10-minute windows of message time, the messages that came too late).

    A window accepts messages until the topic is five minutes past its end, and its state is
    gone an hour after its end.
    """
    base = run_dir(spark, "late_windows")
    job = LateWindowCounts(f"{base}/job", f"{base}/checkpoint", size_seconds=600, grace_seconds=300)
    rides = parse_ride(read_topic(spark, store, "rides", stream=True)).filter("is_ride")
    run_until_done(job.start(rides.withColumn("key", text("key"))))
    return job.counts(spark), job.late(spark)


def run_late_ride_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windowed counts of the landed rides without those that came too late."""
    configure(spark)
    return late_window_counts(spark, message_store(data_dir))[0]


def zone_revenue(spark: SparkSession, store: TopicStore, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(revenue per pickup hour and zone, quarantined messages) of the ride topic.

    Re-sent rides count once. A message without a pickup time, an integer pickup location or a
    numeric amount goes to quarantine with its partition and offset.
    """
    base = run_dir(spark, "zone_revenue")
    body = F.col("body")
    kind = F.schema_of_variant(F.try_variant_get(body, "$.PULocationID", "variant"))
    number = F.schema_of_variant(F.try_variant_get(body, "$.total_amount", "variant")).rlike("^(DECIMAL|DOUBLE|FLOAT|BIGINT)")
    messages = read_topic(spark, store, "rides", stream=True).withColumn("body", json_variant("value")).select(
        # A message without a value is never a copy of another.
        F.when(F.col("value").isNotNull(), content_digest("key", "value")).otherwise(
            F.concat_ws("/", "partition", "offset").cast("binary")
        ).alias("digest"),
        "partition", "offset", "timestamp",
        F.when(is_object(body), F.date_trunc("hour", parse_timestamp(field(body, "tpep_pickup_datetime")))).alias("hour_start"),
        F.when(kind == "BIGINT", field(body, "PULocationID", "int")).alias("PULocationID"),
        F.when(number, field(body, "total_amount", MONEY)).alias("amount"),
    )
    usable = F.col("hour_start").isNotNull() & F.col("PULocationID").isNotNull() & F.col("amount").isNotNull()
    revenue = Snapshots(f"{base}/revenue", REVENUE)
    rejected = ["partition", "offset", "timestamp"]

    def add(table: DataFrame, rides: DataFrame) -> DataFrame:
        new = rides.where(usable).select("hour_start", "PULocationID", F.lit(1).cast("bigint").alias("rides"), "amount")
        return table.union(new).groupBy("hour_start", "PULocationID").agg(
            F.sum("rides").alias("rides"), F.sum("revenue").cast("decimal(28,4)").alias("revenue")
        )

    def use(kept: DataFrame, batch_id: int) -> None:
        revenue.save(add(revenue.before(spark, batch_id), kept), batch_id)
        kept.where(~usable).select(*rejected).write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")

    job = OnceOnly(f"{base}/once", f"{base}/checkpoint", RESENT_WITHIN, LONGEST_DELAY,
                   f"hour_start timestamp, PULocationID int, amount {MONEY}")
    run_until_done(job.start(messages, use))
    rest = job.rest(spark)
    places = bounded_small(zones.select("LocationID", F.col("Borough").alias("borough"), F.col("Zone").alias("zone")))
    table = add(revenue.latest(spark, job.checkpoint), rest).join(places, F.col("PULocationID") == F.col("LocationID"), "left")
    quarantine = spark.read.parquet(f"{base}/quarantine").select(*rejected).union(rest.where(~usable).select(*rejected))
    return table.select("hour_start", "PULocationID", "borough", "zone", "rides", "revenue"), quarantine


def run_streamed_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup hour and zone of the landed ride topic."""
    configure(spark)
    return zone_revenue(spark, message_store(data_dir), load(spark, data_dir, "taxi_zones"))[0]


def waiting_cabs(spark: SparkSession, store: TopicStore, zones: DataFrame) -> DataFrame:
    """Per borough, in how many locations a cab is waiting and since when.

    A cab waits where the current ride ended and no current pickup followed it.
    """
    base = run_dir(spark, "waiting_cabs")
    tables = CurrentValues(f"{base}/tables", f"{base}/checkpoint")
    run_until_done(tables.start(*(read_topic(spark, store, t, stream=True) for t in ("rides", "rides_pickuplocation"))))

    def time_of(side: str, name: str):
        body = json_variant(f"{side}_value")
        return F.when(is_object(body), parse_timestamp(field(body, name)))

    board = tables.joined(spark).select(
        "key", time_of("left", "tpep_dropoff_datetime").alias("dropoff"), time_of("right", "tpep_pickup_datetime").alias("pickup")
    )
    waiting = F.col("dropoff").isNotNull() & ~F.coalesce(F.col("pickup") >= F.col("dropoff"), F.lit(False))
    places = bounded_small(zones.select(F.col("LocationID").cast("string").alias("location"), F.col("Borough").alias("borough")))
    return board.join(places, F.col("key") == F.col("location"), "left").groupBy("borough").agg(
        F.count("*").alias("locations"), F.count_if(waiting).alias("waiting_locations"),
        F.min(F.when(waiting, F.col("dropoff"))).alias("waiting_since"),
    )


def run_waiting_cabs_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board after the last landed message."""
    configure(spark)
    return waiting_cabs(spark, message_store(data_dir), load(spark, data_dir, "taxi_zones"))
