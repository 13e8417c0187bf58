"""Stream sinks and state access: file tables, console output, ad hoc SQL over landed
rows, available-now runs and reads of a running job's keyed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.sequences import running_count
from tripflow.streaming.snapshots import Snapshots


def run_until_done(query: StreamingQuery, timeout_seconds: int | None = None) -> StreamingQuery:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_to_table(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table as batches complete.

    The file sink records committed batches in its own log next to the data, and the
    checkpoint records source progress, so a restarted run neither loses nor repeats a
    message. Aggregates in update or complete mode go through ``publish_stream`` instead.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def to_console(df: DataFrame, mode: str = "append", interval: str = "5 seconds",
               rows: int = 20) -> StreamingQuery:
    """Print each batch, every ``interval``."""
    return (
        df.writeStream.format("console")
        .outputMode(mode)
        .option("numRows", rows)
        .option("truncate", False)
        .trigger(processingTime=interval)
        .start()
    )


def query_landed(spark: SparkSession, path: str, name: str, sql: str) -> DataFrame:
    """Run ad hoc SQL over the rows a stream has landed so far at ``path``.

    The landed rows stay in distributed storage and the SQL runs as a normal job; an
    in-memory sink would instead gather every row in the driver.
    """
    spark.read.parquet(path).createOrReplaceTempView(name)
    return spark.sql(sql)


def read_state(spark: SparkSession, checkpoint: str, operator_id: int = 0) -> DataFrame:
    """The keyed state of a stateful query, read from its checkpoint without stopping or
    changing the job: one row per key with ``key`` and ``value`` structs."""
    return (
        spark.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint)
    )


def publish_changelog_counts(df: DataFrame, key: str, order_col: str, path: str, topic: str,
                             checkpoint: str, state: str, trigger: dict | None = None,
                             chunk_size: int = 1 << 16) -> StreamingQuery:
    """Publish, for every message, the count of messages with its key so far.

    Each micro-batch numbers its messages per key with ``running_count`` (offset chunks,
    so a key holding a large share of a batch is still split over many tasks), adds the
    key's total from the batches before, publishes the rows to
    ``topic=<topic>/batch_id=<n>`` and hands the new totals on. A replayed batch finds the
    same totals and overwrites its own output, so a restart never counts a message twice.
    ``order_col`` must be unique within a key.
    """
    target = f"{path}/topic={topic}"
    totals = Snapshots(state, "_snap_key string, _total bigint")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Read once: numbering and totals both need the rows.
        stored = f"{state}/rows/{batch_id % 2}"
        batch.withColumn(key, F.col(key).cast("string")).write.mode("overwrite").parquet(stored)
        rows = spark.read.parquet(stored)
        prior = totals.before(spark, batch_id)
        numbered = running_count(rows, [key], order_col, chunk_size=chunk_size, name="_in_batch")
        counted = (
            numbered.join(prior, numbered[key].eqNullSafe(prior["_snap_key"]), "left")
            .withColumn("count", (F.coalesce("_total", F.lit(0)) + F.col("_in_batch")).cast("bigint"))
            .drop("_in_batch", "_total", "_snap_key")
        )
        counted.withColumn("value", F.col("count").cast("string")).select(
            F.col(key).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
            *[c for c in counted.columns if c not in (key, "value")], F.col(key).alias("_key_text"),
        ).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
        added = rows.groupBy(F.col(key).alias("_snap_key")).agg(F.count(F.lit(1)).alias("_total"))
        totals.save(prior.union(added).groupBy("_snap_key").agg(F.sum("_total").alias("_total")), batch_id)

    return (
        df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
