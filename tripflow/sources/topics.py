"""Message topics as files.

A topic store is a folder of Parquet envelope files (``topic, partition, offset, key,
value, timestamp``), as a broker dump lands them; it can be read as a batch or as a
stream. Published output goes through ``foreachBatch``: each micro-batch is written to
its own ``batch_id`` folder with overwrite, so a batch replayed after a restart replaces
its own output instead of duplicating it. On a cluster with a broker, ``kafka_options``
switches both sides to the Kafka connector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow import schemas


@dataclass(frozen=True)
class TopicStore:
    """Where topics live: a folder of envelope files (``glob`` picks the files) or, when
    ``kafka_options`` is given, a Kafka cluster. ``files_per_batch`` limits how many new
    files a stream takes at a time."""

    path: str | None = None
    glob: str = "*.parquet"
    files_per_batch: int | None = None
    kafka_options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, store: TopicStore, topic: str, stream: bool = False,
               starting: str = "earliest", positions: str | None = None) -> DataFrame:
    """Messages of one topic as ``partition, offset, key, value, timestamp``.

    With ``starting="latest"`` a stream passes over the messages that are there when the job
    first starts. A broker keeps the start positions in the job's checkpoint; for files they
    are noted in the folder ``positions``, which belongs to the job like its checkpoint.
    """
    reader = spark.readStream if stream else spark.read
    if store.kafka_options:
        df = (
            reader.format("kafka")
            .options(**store.kafka_options)
            .option("subscribe", topic)
            .option("startingOffsets", starting)
            .load()
        )
        return df.select("partition", "offset", "key", "value", "timestamp")
    if stream and store.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", store.files_per_batch)
    df = (
        reader.schema(schemas.ENVELOPE)
        .option("pathGlobFilter", store.glob)
        .option("recursiveFileLookup", "true")
        .parquet(store.path)
    )
    df = df.filter(F.col("topic") == topic).select("partition", "offset", "key", "value", "timestamp")
    if starting == "earliest":
        return df
    if starting != "latest" or not stream or not positions:
        raise ValueError("only a stream with a folder for its positions can start at 'latest'")
    # One row per partition of the topic; a partition that appears later is read from its start.
    ends = read_topic(spark, store, topic).groupBy("partition").agg(F.max("offset").alias("_passed"))
    ends.write.mode("ignore").parquet(positions)
    noted = spark.read.schema("partition int, _passed bigint").parquet(positions)
    return df.join(F.broadcast(noted), "partition", "left").filter(
        F.col("_passed").isNull() | (F.col("offset") > F.col("_passed"))
    ).drop("_passed").select("partition", "offset", "key", "value", "timestamp")


def publish(df: DataFrame, path: str, topic: str, partition_by: list[str] | None = None) -> None:
    """Write a batch of ``key, value`` rows (strings or bytes) to the folder
    ``topic=<topic>``, which names the topic for every row in it."""
    out = df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        *[c for c in df.columns if c not in ("key", "value", "topic")],
    )
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/topic={topic}")


def publish_table(df: DataFrame, path: str, topic: str, key_col: str, value_cols: list[str],
                  fmt: str = "json") -> None:
    """Turn table rows into messages keyed by ``key_col`` (JSON or delimited values) and
    write them to a topic in one batch."""
    from tripflow.functions.messages import encode_delimited, encode_json

    if fmt == "json":
        messages = encode_json(df, value_cols, key=key_col)
    elif fmt == "csv":
        messages = encode_delimited(df, value_cols, key_col=key_col)
    else:
        raise ValueError(f"unknown message format {fmt!r}")
    publish(messages, path, topic)


def publish_stream(df: DataFrame, path: str, topic: str, checkpoint: str,
                   output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Publish a streaming result to a topic folder, restart-safe.

    Every micro-batch goes to ``topic=<t>/batch_id=<n>`` with overwrite, so the message
    log is exactly once per batch even if a batch is replayed. An empty batch -1 gives the
    topic its columns before any message arrives.
    """
    target = f"{path}/topic={topic}"

    def messages(rows: DataFrame) -> DataFrame:
        return rows.select(
            F.col("key").cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"),
            *[c for c in rows.columns if c not in ("key", "value")],
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        messages(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    write_batch(df.sparkSession.createDataFrame([], df.schema), -1)

    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_published(spark: SparkSession, path: str, topic: str) -> DataFrame:
    """All messages published to a topic folder, with the batch that wrote each."""
    return spark.read.parquet(f"{path}/topic={topic}")


def last_per_key(messages: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last message per key by ``order`` (for example ``batch_id``): a compacted log.

    A max-by aggregate, combined map-side, so a hot key is reduced before the shuffle.
    """
    rest = [c for c in messages.columns if c not in keys]
    latest = messages.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_last")
    )
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
