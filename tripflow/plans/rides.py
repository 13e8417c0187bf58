"""Ride-topic jobs: running, windowed and per-message counts, sessions, branching, timed
joins, format conversion, landing, compaction and state reads.

Streaming jobs read the ride topics as a stream, run with an available-now trigger and a
checkpoint in the shared root, publish through restart-safe sinks, and return what they
published, read back. Order-dependent batch jobs (sessions, re-send filtering) split hot
keys into chunks, since a third of all messages may share a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.messages import (
    convert_version,
    decode_delimited,
    encode_json,
    parse_pickup,
    parse_ride,
    parse_snake_ride,
    text,
)
from tripflow.functions.time import duration, format_time
from tripflow.operators.sequences import keep_spaced, sessionize
from tripflow.session import configure, run_dir
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load, table_path
from tripflow.sources.topics import (
    TopicStore,
    last_per_key,
    publish_stream,
    publish_table,
    read_published,
    read_topic,
)
from tripflow.streaming.resent import content_digest
from tripflow.streaming.sinks import (
    publish_changelog_counts,
    query_landed,
    read_state,
    run_until_done,
    stream_to_table,
)
from tripflow.streaming.timed_join import TimedJoin
from tripflow.streaming.transforms import (
    branch,
    enrich_stream,
    interval_join,
    join_latest,
    latest_by_key,
    running_count,
    sliding_count,
    tumbling_count,
)

YELLOW_FIELDS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]


def message_store(data_dir: str) -> TopicStore:
    """The ride topics as landed in a data folder or its subfolders, as files or folders of files."""
    return TopicStore(path=table_path(data_dir, "{,*/,*/*/}ride_messages"), glob="*")


def rides(spark: SparkSession, data_dir: str, stream: bool) -> DataFrame:
    """JSON ride messages that parse as objects, with typed fields."""
    df = parse_ride(read_topic(spark, message_store(data_dir), "rides", stream=stream))
    return df.filter(F.col("is_ride"))


def delimited_rides(spark: SparkSession, data_dir: str, stream: bool) -> DataFrame:
    """Delimited ride messages split into their seven typed fields."""
    return decode_delimited(read_topic(spark, message_store(data_dir), "rides_csv", stream=stream))


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    base = run_dir(spark, job)
    return f"{base}/topics", f"{base}/checkpoints"


def vendor_counts_stream(spark: SparkSession, data_dir: str, topics: str, checkpoint: str,
                         where=None, name: str = "vendor_counts", key: str = "vendor_id"):
    """Start the running count of rides per ``key`` (vendor by default) and publish every
    update to topic ``name``."""
    parsed = rides(spark, data_dir, stream=True)
    counts = running_count(parsed.filter(F.col(key).isNotNull()), [key], where=where)
    out = counts.select(F.col(key).alias("key"), F.col("count").cast("string").alias("value"), key, "count")
    return publish_stream(out, topics, name, checkpoint, output_mode="update")


def run_vendor_ride_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ride counts per vendor over the JSON ride stream."""
    configure(spark)
    topics, ckpt = _paths(spark, "vendor_counts")
    run_until_done(vendor_counts_stream(spark, data_dir, topics, f"{ckpt}/vendor_counts"))
    latest = last_per_key(read_published(spark, topics, "vendor_counts"), ["vendor_id"], ["batch_id"])
    return latest.select(F.col("vendor_id").cast("string"), F.col("count").cast("bigint"))


def run_payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ride counts for payment types 1 and 2."""
    configure(spark)
    topics, ckpt = _paths(spark, "payment_counts")
    run_until_done(
        vendor_counts_stream(
            spark, data_dir, topics, f"{ckpt}/payment_type_counts",
            where=F.col("payment_type").isin("1", "2"), name="payment_type_counts",
            key="payment_type",
        )
    )
    latest = last_per_key(read_published(spark, topics, "payment_type_counts"), ["payment_type"], ["batch_id"])
    return latest.select(F.col("payment_type").cast("string"), F.col("count").cast("bigint"))


def run_read_stream_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor-count job's keyed state, read from its checkpoint."""
    configure(spark)
    topics, ckpt = _paths(spark, "vendor_counts")
    run_until_done(vendor_counts_stream(spark, data_dir, topics, f"{ckpt}/vendor_counts"))
    state = read_state(spark, f"{ckpt}/vendor_counts")
    return state.select(
        F.col("key.vendor_id").cast("string").alias("vendor_id"),
        F.col("value.count").cast("bigint").alias("count"),
    )


def run_ride_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """A count per ride message: its key's messages so far, published per message."""
    configure(spark)
    topics, ckpt = _paths(spark, "ride_count_changelog")
    raw = read_topic(spark, message_store(data_dir), "rides", stream=True)
    rides_ = parse_ride(raw).filter(F.col("is_ride")).select(
        "partition", "offset", text("key").alias("key")
    )
    run_until_done(
        publish_changelog_counts(rides_, "key", "offset", topics, "ride_counts",
                                 f"{ckpt}/changelog", f"{ckpt}/changelog_state")
    )
    back = read_published(spark, topics, "ride_counts")
    return back.select("partition", "offset", text("key").alias("key"), F.col("count").cast("bigint"))


def _windowed(df: DataFrame, key: str, topics: str, topic: str, ckpt: str) -> DataFrame:
    out = df.select(
        F.col(key).cast("string").alias("key"),
        F.concat_ws(", ", format_time("window_start"), format_time("window_end"), F.col("count").cast("string")).alias("value"),
        F.col(key).alias("_group"), "window_start", "window_end", "count",
    )
    run_until_done(publish_stream(out, topics, topic, ckpt, output_mode="update"))
    return last_per_key(read_published(df.sparkSession, topics, topic), ["_group", "window_start"], ["batch_id"])


def run_tumbling_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride counts per key in 10-second windows of message time."""
    configure(spark)
    topics, ckpt = _paths(spark, "tumbling")
    parsed = rides(spark, data_dir, stream=True).withColumn("key", text("key"))
    counts = tumbling_count(parsed, "key", "timestamp", "10 seconds", grace="5 seconds")
    latest = _windowed(counts, "key", topics, "location_counts", f"{ckpt}/tumbling")
    return latest.select(
        F.col("_group").alias("key"), "window_start", "window_end", F.col("count").cast("bigint")
    )


def _sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = delimited_rides(spark, data_dir, stream=True).filter(
        F.col("vendor_id").isNotNull() & F.col("tpep_pickup_datetime").isNotNull()
    )
    # Every message counts, however late; with few vendors and windows the state stays small.
    return sliding_count(parsed, "vendor_id", "tpep_pickup_datetime", "10 minutes", "5 minutes")


def run_sliding_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited ride counts per vendor in 10-minute windows every 5 minutes."""
    configure(spark)
    topics, ckpt = _paths(spark, "sliding")
    latest = _windowed(_sliding_counts(spark, data_dir), "vendor_id", topics, "vendor_windows", f"{ckpt}/sliding")
    return latest.select(
        F.col("_group").cast("int").alias("vendor_id"), "window_start", "window_end",
        F.col("count").cast("bigint"),
    )


def run_csv_rides_windowed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two queries, one checkpoint each: windowed counts published with their window,
    and running totals per vendor."""
    configure(spark)
    topics, ckpt = _paths(spark, "csv_windowed")
    totals = running_count(
        delimited_rides(spark, data_dir, stream=True).filter(F.col("vendor_id").isNotNull()), ["vendor_id"]
    ).select(F.col("vendor_id").cast("string").alias("key"), F.col("count").cast("string").alias("value"), "vendor_id")
    totals_query = publish_stream(totals, topics, "vendor_totals", f"{ckpt}/totals", output_mode="update")
    latest = _windowed(_sliding_counts(spark, data_dir), "vendor_id", topics, "vendor_windows", f"{ckpt}/windows")
    run_until_done(totals_query)
    return latest.select(text("key").alias("key"), text("value").alias("value"))


def payment_sessions(messages: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Ride count per payment type in sessions closing after ``gap_seconds`` of silence."""
    rides_ = parse_ride(messages).filter(F.col("is_ride") & F.col("payment_type").isNotNull())
    # Sessions read their input several times (rows and per-chunk summaries); the two
    # needed columns are parsed once and stored in the shared folder.
    events = cut_lineage(rides_.select("payment_type", "timestamp"), "session_events")
    with_start = sessionize(events, ["payment_type"], "timestamp", gap_seconds)
    return with_start.groupBy("payment_type", "session_start").agg(
        (F.max("timestamp") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("count"),
    )


def run_payment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride counts per payment type in 60-second activity sessions."""
    configure(spark)
    return payment_sessions(read_topic(spark, message_store(data_dir), "rides"))


def run_branch_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages routed to the high or low amount topic."""
    configure(spark)
    topics, ckpt = _paths(spark, "branch")
    parsed = rides(spark, data_dir, stream=True).filter(F.col("total_is_number"))
    routed = branch(parsed, F.col("total_amount") >= 40, "high_amount", "low_amount")
    back = []
    for target in ("high_amount", "low_amount"):
        own = routed.filter(F.col("target_topic") == target).select("key", "value", "partition", "offset")
        run_until_done(publish_stream(own, topics, target, f"{ckpt}/{target}"))
        back.append(read_published(spark, topics, target).withColumn("target_topic", F.lit(target)))
    return back[0].unionByName(back[1]).select("partition", "offset", "target_topic", "key", "value")


def match_dropoffs(ride_msgs: DataFrame, pickup_msgs: DataFrame, within_seconds: int = 1200,
                   max_gap_minutes: int = 10, grace: str | None = None) -> DataFrame:
    """Match each ride to pickups at its dropoff location (equal keys) whose message times
    differ by at most ``within_seconds``, keeping pairs where the pickup follows the
    dropoff by at most ``max_gap_minutes`` whole minutes."""
    # Only a JSON object has these times, and a message without its time matches nothing, so one
    # condition stands for both; checking the body's type too would parse every message once more.
    r = parse_ride(ride_msgs).filter(F.col("tpep_dropoff_datetime").isNotNull()).select(
        text("key").alias("r_key"), F.col("timestamp").alias("r_time"),
        F.col("vendor_id").alias("VendorID"), F.col("tpep_dropoff_datetime").alias("lastDropoffTime"),
    )
    p = parse_pickup(pickup_msgs).filter(F.col("tpep_pickup_datetime").isNotNull()).select(
        text("key").alias("p_key"), F.col("timestamp").alias("p_time"),
        "PULocationID", F.col("tpep_pickup_datetime").alias("pickupTime"),
    )
    joined = interval_join(r, p, "r_key", "p_key", "r_time", "p_time", within_seconds,
                           left_grace=grace, right_grace=grace)
    gap = duration("lastDropoffTime", "pickupTime", "whole_minutes")
    return joined.filter(gap <= max_gap_minutes).select(
        "VendorID", F.col("PULocationID").cast("bigint"), "pickupTime", "lastDropoffTime"
    )


def run_match_dropoffs_to_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups at a ride's dropoff location within 20 minutes, published as vendor info."""
    configure(spark)
    topics, ckpt = _paths(spark, "vendor_info")
    store = message_store(data_dir)
    matches = match_dropoffs(
        read_topic(spark, store, "rides", stream=True),
        read_topic(spark, store, "rides_pickuplocation", stream=True),
        # A message may still match 20 minutes after its time, and 5 more are granted.
        grace="25 minutes",
    )
    columns = ["VendorID", "PULocationID", "pickupTime", "lastDropoffTime"]
    out = encode_json(matches, columns, key="PULocationID", carry=columns)
    run_until_done(publish_stream(out, topics, "vendor_info", f"{ckpt}/join"))
    return read_published(spark, topics, "vendor_info").select(*columns)


def rides_with_pickups(spark: SparkSession, store: TopicStore, how: str) -> DataFrame:
    """Rides and the pickups at their dropoff location within 20 minutes, joined as streams.

    Columns start with ``left_`` for the ride and ``right_`` for the pickup. However the
    topics are cut into batches, and however late a message comes, the rows are the same.
    """
    def messages(topic: str) -> DataFrame:
        return read_topic(spark, store, topic, stream=True).filter(F.col("value").isNotNull()).select(
            "partition", "offset", text("key").alias("key"), F.col("timestamp").alias("time")
        )

    base = run_dir(spark, "timed_join")
    join = TimedJoin(f"{base}/join", f"{base}/checkpoint", within_seconds=1200)
    run_until_done(join.start(messages("rides"), messages("rides_pickuplocation")))
    return join.result(spark, how, ended=True)


def rides_and_pickups(spark: SparkSession, store: TopicStore) -> DataFrame:
    """Every ride with each pickup at its dropoff location within 20 minutes, or none."""
    return rides_with_pickups(spark, store, "left").select(
        F.col("left_partition").alias("ride_partition"), F.col("left_offset").alias("ride_offset"),
        F.col("right_partition").alias("pickup_partition"), F.col("right_offset").alias("pickup_offset"),
        F.col("left_key").alias("key"),
    )


def run_rides_pickups_outer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed rides with their pickups."""
    configure(spark)
    return rides_and_pickups(spark, message_store(data_dir))


def taxi_supply_gaps(spark: SparkSession, store: TopicStore) -> DataFrame:
    """Per location and hour: dropoffs and pickups that met, and those of each that did not."""
    pairs = rides_with_pickups(spark, store, "full")
    ride, pickup = F.col("left_time").isNotNull(), F.col("right_time").isNotNull()
    return pairs.groupBy(
        F.coalesce("left_key", "right_key").alias("location"),
        F.date_trunc("hour", F.coalesce("left_time", "right_time")).alias("hour_start"),
    ).agg(
        F.count_if(ride & pickup).alias("matched_pairs"),
        F.count_if(ride & ~pickup).alias("idle_dropoffs"),
        F.count_if(~ride & pickup).alias("unmet_pickups"),
    )


def run_taxi_supply_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply gaps of the landed ride topics."""
    configure(spark)
    return taxi_supply_gaps(spark, message_store(data_dir))


def clock_time(clock: str, event_time: str, message_time: str = "timestamp"):
    """The time that a windowed count goes by: of the event, its message, or its processing."""
    clocks = {"event": F.col(event_time), "message": F.col(message_time), "processing": F.current_timestamp()}
    return clocks[clock]


def run_hourly_rides_by_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per hour by dropoff time and by message time, which differ by late reports."""
    configure(spark)
    topics, ckpt = _paths(spark, "hours_by_clock")

    def hours(clock: str) -> DataFrame:
        timed = rides(spark, data_dir, stream=True).select(
            F.lit(clock).alias("clock"), clock_time(clock, "tpep_dropoff_datetime").alias("time")
        )
        # Every message counts, however late; there is one count per hour to keep.
        counts = tumbling_count(timed.filter(F.col("time").isNotNull()), "clock", "time", "1 hour")
        return _windowed(counts, "clock", topics, f"{clock}_hours", f"{ckpt}/{clock}")

    def total(clock: str):
        return F.coalesce(F.sum(F.when(F.col("_group") == clock, F.col("count"))), F.lit(0)).cast("bigint")

    both = hours("event").unionByName(hours("message"))
    return both.groupBy(F.col("window_start").alias("hour_start")).agg(
        total("event").alias("event_rides"), total("message").alias("message_rides")
    )


def run_publish_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2021 yellow trips published as JSON ride messages, read back."""
    configure(spark)
    topics = f"{run_dir(spark, 'publish')}/topics"
    month = load(spark, data_dir, "yellow_trips").filter(F.col("source_file") == "yellow_tripdata_2021-01.csv.gz")
    publish_table(month, topics, "rides", "DOLocationID", YELLOW_FIELDS, fmt="json")
    back = read_published(spark, topics, "rides")
    return back.select(text("key").alias("key"), text("value").alias("value"))


def _split_by_fit(df: DataFrame, fit_col: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows once, partitioned by whether they fit; returns (fitting, quarantined)."""
    df.write.partitionBy(fit_col).parquet(path)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).parquet(path).withColumn(fit_col, F.col(fit_col).cast("boolean"))
    return back.filter(F.col(fit_col)), back.filter(~F.col(fit_col))


def run_decode_json_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snake-case JSON ride messages that fit, as typed rows."""
    configure(spark)
    msgs = read_topic(spark, message_store(data_dir), "rides_json")
    parsed = parse_snake_ride(msgs)
    cols = [
        "partition", "offset", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
        "passenger_count", "trip_distance", "pu_location_id", "do_location_id", "payment_type",
        "fare_amount", "tip_amount", "total_amount",
    ]
    rows = parsed.select(*cols, "value", F.col("fits"))
    good, _quarantine = _split_by_fit(rows, "fits", f"{run_dir(spark, 'decode_json')}/rides")
    return good.select(*cols)


AVRO_WRITER_SCHEMA = """{
  "type": "record", "name": "RideMessage", "namespace": "tripflow",
  "fields": [
    {"name": "key", "type": {"type": "record", "name": "RideKey",
      "fields": [{"name": "vendor_id", "type": "int"}]}},
    {"name": "value", "type": {"type": "record", "name": "RideValue",
      "fields": [{"name": "vendor_id", "type": "int"},
                 {"name": "passenger_count", "type": "int"},
                 {"name": "trip_distance", "type": "float"},
                 {"name": "payment_type", "type": "int"},
                 {"name": "total_amount", "type": "float"}]}}
  ]
}"""

AVRO_READER_SCHEMA = """{
  "type": "record", "name": "RideMessage", "namespace": "tripflow",
  "fields": [
    {"name": "key", "type": {"type": "record", "name": "RideKey",
      "fields": [{"name": "vendor_id", "type": "int"}]}},
    {"name": "value", "type": {"type": "record", "name": "RideValue",
      "fields": [{"name": "vendor_id", "type": "int"},
                 {"name": "passenger_count", "type": "int"},
                 {"name": "trip_distance", "type": "float"},
                 {"name": "payment_type", "type": "int"},
                 {"name": "total_amount", "type": "float"},
                 {"name": "pu_location_id", "type": ["null", "long"], "default": null}]}}
  ]
}"""

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
AVRO_VALUE_FIELDS = ["vendor_id", "passenger_count", "trip_distance", "payment_type", "total_amount"]


def write_avro(df: DataFrame, path: str, schema: str = AVRO_WRITER_SCHEMA) -> None:
    """Write ``key`` and ``value`` records as Avro files under a declared writer schema."""
    df.write.format(AVRO_FORMAT).option("avroSchema", schema).save(path)


def read_avro(spark: SparkSession, path: str, schema: str = AVRO_READER_SCHEMA) -> DataFrame:
    """Read Avro records under a reader schema (which may add optional fields)."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema).load(path)


def run_avro_ride_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited rides written as Avro records and read back under a newer schema."""
    configure(spark)
    parsed = delimited_rides(spark, data_dir, stream=False).select(
        F.col("vendor_id").cast("int"), F.col("passenger_count").cast("int"),
        F.col("trip_distance").cast("float"), F.col("payment_type").cast("int"),
        F.col("total_amount").cast("float"),
    )
    complete = None
    for c in AVRO_VALUE_FIELDS:
        cond = F.col(c).isNotNull()
        complete = cond if complete is None else complete & cond
    base = run_dir(spark, "avro")
    records = parsed.withColumn("_complete", complete)
    writable, set_aside = _split_by_fit(records, "_complete", f"{base}/parsed")
    set_aside.agg(F.count(F.lit(1)).alias("rows_set_aside")).write.parquet(f"{base}/report")
    write_avro(
        writable.select(
            F.struct("vendor_id").alias("key"), F.struct(*AVRO_VALUE_FIELDS).alias("value")
        ),
        f"{base}/avro",
    )
    back = read_avro(spark, f"{base}/avro")
    return back.select(*[F.col(f"value.{c}").alias(c) for c in AVRO_VALUE_FIELDS])


RIDE_V2 = T.StructType(
    [
        T.StructField("vendorId", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pu_location_id", T.LongType()),
    ]
)


def convert_rides(messages: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(version-1 ride records converted to the next version, those that do not fit it).

    Records set aside keep their whole message and its partition and offset.
    """
    v1 = parse_ride(messages).filter(F.col("is_ride"))
    converted = convert_version(
        v1, RIDE_V2, renames={"vendor_id": "vendorId"},
        checks={"vendorId": F.col("vendor_id").rlike(r"^[+-]?[0-9]+$")}, carry=("partition", "offset", "value"),
    )
    good, quarantine = _split_by_fit(converted, "fits", folder)
    return good.select(*RIDE_V2.fieldNames()), quarantine.select("partition", "offset", "value")


def run_convert_ride_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version-1 ride records that fit the next version, converted."""
    configure(spark)
    messages = read_topic(spark, message_store(data_dir), "rides")
    return convert_rides(messages, f"{run_dir(spark, 'versions')}/records")[0]


STREAM_TABLE_COLUMNS = [
    "partition", "offset", "timestamp", "vendor_id", "tpep_pickup_datetime",
    "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "payment_type", "total_amount",
]


def run_stream_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON ride stream landed in a file table, resumed once."""
    configure(spark)
    base = run_dir(spark, "landed_rides")
    for _ in range(2):
        # A second available-now run resumes from the checkpoint and adds nothing.
        landed = rides(spark, data_dir, stream=True).select(*STREAM_TABLE_COLUMNS)
        run_until_done(stream_to_table(landed, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select(*STREAM_TABLE_COLUMNS)


def run_live_distinct_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vendors and rides among the delimited rides landed so far."""
    configure(spark)
    base = run_dir(spark, "live_rides")
    parsed = delimited_rides(spark, data_dir, stream=True).filter(F.col("value").isNotNull())
    run_until_done(stream_to_table(parsed.drop("key", "value"), f"{base}/table", f"{base}/checkpoint"))
    return query_landed(
        spark, f"{base}/table", "rides_csv_so_far",
        "SELECT count(DISTINCT vendor_id) AS vendors, count(*) AS rides FROM rides_csv_so_far",
    )


def run_dedupe_resent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages with repeats of the same key and value within 10 minutes dropped."""
    configure(spark)
    msgs = read_topic(spark, message_store(data_dir), "rides").filter(F.col("value").isNotNull())
    # Grouping by a digest keeps message bodies out of keys and comparisons.
    msgs = msgs.withColumn("digest", content_digest("key", "value"))
    return keep_spaced(msgs, ["digest"], ["timestamp", "partition", "offset"], "timestamp", 600).select(
        "partition", "offset", "key", "value", "timestamp"
    )


def compact_topic(messages: DataFrame) -> DataFrame:
    """A topic compacted to its current value per key (NULL deletes the key)."""
    return latest_by_key(
        messages.withColumn("key", text("key")), "key", ["partition", "offset"],
        ["offset", "timestamp", "value"], deleted_when_null="value",
    ).select("key", "offset", "timestamp", text("value").alias("value"))


def run_latest_pickup_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup topic compacted to its current message per key."""
    configure(spark)
    return compact_topic(read_topic(spark, message_store(data_dir), "rides_pickuplocation"))


def run_join_latest_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ride and current pickup per location, joined."""
    configure(spark)
    store = message_store(data_dir)

    def keyed(topic):
        return read_topic(spark, store, topic).withColumn("key", text("key"))

    joined = join_latest(
        keyed("rides"), keyed("rides_pickuplocation"), "key", ["partition", "offset"],
        {"offset": "ride_offset", "value": "ride_value"},
        {"offset": "pickup_offset", "value": "pickup_value"},
        deleted_when_null="value",
    )
    return joined.select(
        "key", "ride_offset", text("ride_value").alias("ride_value"), "pickup_offset",
        text("pickup_value").alias("pickup_value"),
    )


def run_enrich_rides_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON ride stream with pickup borough and zone from the lookup."""
    configure(spark)
    base = run_dir(spark, "enriched")
    zones = load(spark, data_dir, "taxi_zones").select(
        F.col("LocationID"), F.col("Borough").alias("pickup_borough"), F.col("Zone").alias("pickup_zone")
    )
    enriched = enrich_stream(rides(spark, data_dir, stream=True), zones, "PULocationID", "LocationID").select(
        "partition", "offset", "PULocationID", "pickup_borough", "pickup_zone", "total_amount"
    )
    run_until_done(stream_to_table(enriched, f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")
