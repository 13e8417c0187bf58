"""Windowed counts with a lateness bound that does not depend on micro-batches.

Spark's own watermark moves between batches, so what it drops depends on how a stream is cut.
Here every partition of a topic has a clock, the greatest time among its messages so far. A
message is too late if the clock had passed the end of its window by the allowed lateness when
it arrived. Both clocks and open windows are handed from batch to batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.sequences import running_max
from tripflow.streaming.snapshots import Snapshots, prepare, read_batches, start_batches

_WINDOW = "partition int, key string, window_start timestamp, window_end timestamp"


@dataclass(frozen=True)
class LateWindowCounts:
    """Counts per key in windows of ``size_seconds``, up to ``grace_seconds`` late.

    A window's count stays in the state until the clock is ``keep_seconds`` past its end. The
    job owns the folders ``path`` and ``checkpoint``.
    """

    path: str
    checkpoint: str
    size_seconds: int
    grace_seconds: int
    keep_seconds: int = 3600

    def __post_init__(self):
        if self.keep_seconds < self.grace_seconds:
            raise ValueError("a window must be kept as long as messages for it are accepted")

    @property
    def clocks(self) -> Snapshots:
        return Snapshots(f"{self.path}/clocks", "partition int, clock timestamp")

    @property
    def open_windows(self) -> Snapshots:
        return Snapshots(f"{self.path}/windows", f"{_WINDOW}, count bigint")

    def start(self, messages: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Count a stream of ``partition, offset, key, timestamp``."""
        spark = messages.sparkSession
        prepare(spark, f"{self.path}/late/batch_id=-1", "partition int, offset bigint, key string, timestamp timestamp")
        rows = messages.select("partition", "offset", "key", "timestamp").where("timestamp is not null")
        return start_batches(rows, self._step, self.checkpoint, trigger)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.clocks.before(spark, batch_id)
        seen = running_max(batch, ["partition"], "offset", "timestamp", "own_clock")
        # One row for each partition of the topic.
        timed = seen.join(F.broadcast(before), "partition", "left").withColumn("clock", F.greatest("own_clock", "clock"))
        window = F.window("timestamp", f"{self.size_seconds} seconds")
        timed = timed.withColumn("window", window).withColumn(
            "late", F.col("window.end") + F.make_dt_interval(secs=F.lit(self.grace_seconds)) <= F.col("clock")
        )
        timed.where("late").select("partition", "offset", "key", "timestamp").write.mode("overwrite").parquet(
            f"{self.path}/late/batch_id={batch_id}"
        )
        clocks = before.union(batch.groupBy("partition").agg(F.max("timestamp"))).groupBy("partition").agg(
            F.max("clock").alias("clock")
        )
        self.clocks.save(clocks, batch_id)

        names = ["partition", "key", "window_start", "window_end"]
        counted = timed.where("not late").select(
            "partition", "key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
            F.lit(1).cast("bigint").alias("count"), F.lit(True).alias("new"),
        )
        # Partial sums are made before the exchange, so a busy key is no burden.
        total = self.open_windows.before(spark, batch_id).withColumn("new", F.lit(False)).union(counted).groupBy(*names).agg(
            F.sum("count").alias("count"), F.max("new").alias("new")
        )
        total.where("new").drop("new").write.mode("overwrite").parquet(f"{self.path}/counts/batch_id={batch_id}")
        kept = F.col("window_end") + F.make_dt_interval(secs=F.lit(self.keep_seconds)) > F.col("clock")
        now = self.clocks.before(spark, batch_id + 1)
        self.open_windows.save(total.drop("new").join(F.broadcast(now), "partition").where(kept).drop("clock"), batch_id)

    def counts(self, spark: SparkSession) -> DataFrame:
        """(key, window_start, window_end, count) as last published."""
        published = read_batches(spark, f"{self.path}/counts", f"{_WINDOW}, count bigint")
        last = published.groupBy("partition", "key", "window_start", "window_end").agg(F.max_by("count", "batch_id").alias("count"))
        return last.groupBy("key", "window_start", "window_end").agg(F.sum("count").alias("count"))

    def late(self, spark: SparkSession) -> DataFrame:
        """Messages that came too late and were not counted."""
        return read_batches(
            spark, f"{self.path}/late", "partition int, offset bigint, key string, timestamp timestamp"
        ).drop("batch_id")
