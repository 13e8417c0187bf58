"""Tables that change as a topic brings new values for their keys, joined while they change."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.streaming.snapshots import Snapshots, read_batches, start_batches
from tripflow.streaming.transforms import latest_by_key

_CURRENT = "key string, {0}_partition int, {0}_offset bigint, {0}_timestamp timestamp, {0}_value binary"


@dataclass(frozen=True)
class CurrentValues:
    """The current messages of two topics per key, side by side.

    The message of greatest partition and offset is a key's current one; a NULL value deletes
    it. Each batch merges its new messages into the stored tables and publishes the joined row
    of every key it changed. The job owns the folders ``path`` and ``checkpoint``.
    """

    path: str
    checkpoint: str

    @property
    def _state(self) -> Snapshots:
        return Snapshots(f"{self.path}/current", "side string, key string, partition int, offset bigint, "
                                                 "timestamp timestamp, value binary")

    def start(self, left: DataFrame, right: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Follow two topics of ``partition, offset, key, value, timestamp``."""

        def side(messages: DataFrame, name: str) -> DataFrame:
            return messages.select(F.lit(name).alias("side"), F.col("key").cast("string").alias("key"),
                                   "partition", "offset", "timestamp", "value")

        return start_batches(side(left, "left").union(side(right, "right")), self._step, self.checkpoint, trigger)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        merged = self._state.before(spark, batch_id).union(batch).withColumn("table", F.struct("side", "key"))
        # Deleted keys keep their NULL, so an older message that comes later does not revive them.
        current = latest_by_key(merged, "table", ["partition", "offset"], ["partition", "offset", "timestamp", "value"])
        self._state.save(current.select("table.side", "table.key", "partition", "offset", "timestamp", "value"), batch_id)
        changed = batch.select(F.col("key").alias("changed_key")).distinct()
        stored = self._state.before(spark, batch_id + 1)
        stored = stored.join(changed, F.col("key").eqNullSafe(F.col("changed_key")), "left_semi")

        def newest(side: str, column: str):
            return F.max(F.when((F.col("side") == side) & F.col("value").isNotNull(), F.col(column))).alias(f"{side}_{column}")

        # Each side has one row per key, so the maximum only picks it.
        stored.groupBy("key").agg(
            *(newest(side, c) for side in ("left", "right") for c in ("partition", "offset", "timestamp", "value"))
        ).write.mode("overwrite").parquet(f"{self.path}/changes/batch_id={batch_id}")

    def joined(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """One row per key with a current message on either side, as of batch ``upto`` or now."""
        columns = _CURRENT.format("left") + _CURRENT.format("right").removeprefix("key string")
        changes = read_batches(spark, f"{self.path}/changes", columns)
        if upto is not None:
            changes = changes.where(F.col("batch_id") <= upto)
        keep = [c for c in changes.columns if c not in ("key", "batch_id")]
        return latest_by_key(changes, "key", ["batch_id"], keep).where("left_offset is not null or right_offset is not null")
