"""A timed outer join of two message streams whose results are corrected by late messages.

A stream-stream join forgets messages once its watermark has passed them, so its result
depends on how the streams are cut into batches. Here messages are stored by the hour, and
each batch joins its new messages to the stored ones of the hours nearby. A message without
a partner is given out once its window has closed; a pair that a late message makes
afterwards takes the place of that row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.streaming.snapshots import Snapshots, prepare, read_batches, start_batches
from tripflow.streaming.transforms import interval_join

MESSAGE = "partition int, offset bigint, key string, time timestamp"
_COLUMNS = ["partition", "offset", "key", "time"]
_STORED = f"side string, {MESSAGE}"
_PAIR = ", ".join(f"{side}_{column}" for side in ("left", "right") for column in MESSAGE.split(", "))
_HOUR = 3600


@dataclass(frozen=True)
class TimedJoin:
    """Rows of two streams with equal keys and times at most ``within_seconds`` apart.

    ``path`` and ``checkpoint`` are the job's own folders; both sides have the columns of
    MESSAGE, of which partition and offset identify a row.
    """

    path: str
    checkpoint: str
    within_seconds: int

    @property
    def _clock(self) -> Snapshots:
        return Snapshots(f"{self.path}/clock", "clock bigint")

    def _stored(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{_STORED}, hour bigint, batch_id bigint").parquet(f"{self.path}/messages")

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        a, b = (
            rows.select(*(F.col(c).alias(f"{name}_{c}") for c in _COLUMNS))
            for rows, name in ((left, "left"), (right, "right"))
        )
        return interval_join(a, b, "left_key", "right_key", "left_time", "right_time", self.within_seconds)

    def _unpaired(self, rows: DataFrame, others: DataFrame) -> DataFrame:
        """Rows without a partner among the others.

        In a stretch of time no longer than the bound, the first or the last message of a key is
        the nearest to any row outside, and all are near a row inside. So these two stand for
        all of a stretch, however many messages a busy key has there.
        """
        stretches = others.groupBy("key", F.floor(F.unix_seconds("time") / self.within_seconds)).agg(
            F.array_distinct(F.array(F.min("time"), F.max("time"))).alias("ends")
        )
        ends = stretches.select(F.col("key").alias("other_key"), F.explode("ends").alias("other_time"))
        return interval_join(rows.select(*_COLUMNS), ends, "key", "other_key", "time", "other_time",
                             self.within_seconds, how="left_anti")

    def _open_since(self, clock: int) -> int:
        """The first hour with messages whose window is still open at ``clock``."""
        return (clock - self.within_seconds * 1_000_000) // (_HOUR * 1_000_000)

    def start(self, left: DataFrame, right: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Join two streams; the results are read with ``result``."""
        spark = left.sparkSession
        prepare(spark, f"{self.path}/messages", f"{_STORED}, hour bigint, batch_id bigint")
        both = left.select(F.lit("left").alias("side"), *_COLUMNS).union(
            right.select(F.lit("right").alias("side"), *_COLUMNS)
        )
        return start_batches(both, self._step, self.checkpoint, trigger)

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        hour = F.floor(F.unix_seconds("time") / _HOUR)
        dated = batch.select("*", hour.alias("hour"), F.lit(batch_id).cast("bigint").alias("batch_id"))
        # Dealt out by the hour, or each task would leave a small file in every hour.
        dated.hint("rebalance", F.col("hour")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("hour", "batch_id").parquet(f"{self.path}/messages")
        stored = self._stored(spark).where(F.col("batch_id") <= batch_id)
        # As many rows as the batch touches hours.
        hours = stored.where(F.col("batch_id") == batch_id).groupBy("hour").agg(
            F.max(F.unix_micros("time")).alias("last")
        ).collect()
        before = self._clock.before(spark, batch_id).first()
        before = before.clock if before else None
        clock = max([r.last for r in hours] + ([before] if before is not None else []), default=None)
        self._clock.save(spark.createDataFrame([(clock,)], "clock bigint"), batch_id)

        # A partner stands at most this many hours away.
        reach = self.within_seconds // _HOUR + 1
        nearby = F.col("hour").isin(sorted({r.hour + d for r in hours for d in range(-reach, reach + 1)}))
        near = stored.where(nearby)
        new, old = near.where(F.col("batch_id") == batch_id), near.where(F.col("batch_id") < batch_id)

        def side(rows: DataFrame, name: str) -> DataFrame:
            return rows.where(F.col("side") == name)

        pairs = self._pairs(side(new, "left"), side(near, "right"))
        if batch_id > 0:
            pairs = pairs.unionByName(self._pairs(side(old, "left"), side(new, "right")))
        pairs.write.mode("overwrite").parquet(f"{self.path}/pairs/batch_id={batch_id}")

        # Windows that closed since the batch before, and new messages that came after theirs had.
        span = self.within_seconds * 1_000_000
        closes = F.unix_micros("time") + span
        closing, others = stored.where(closes < F.lit(clock)), stored
        if before is not None:
            since = self._open_since(before)
            recent = (F.col("hour") >= since) | F.col("hour").isin([r.hour for r in hours])
            closing = closing.where(recent & ((closes >= before) | (F.col("batch_id") == batch_id)))
            others = stored.where(nearby | (F.col("hour") >= since - reach))
        alone = self._unpaired(side(closing, "left"), side(others, "right")).select(F.lit("left").alias("side"), "*").union(
            self._unpaired(side(closing, "right"), side(others, "left")).select(F.lit("right").alias("side"), "*")
        )
        alone.write.mode("overwrite").parquet(f"{self.path}/unmatched/batch_id={batch_id}")

    def unmatched(self, spark: SparkSession) -> DataFrame:
        """The log of messages given out without a partner; a pair may have replaced them since."""
        return read_batches(spark, f"{self.path}/unmatched", _STORED)

    def result(self, spark: SparkSession, how: str = "left", ended: bool = False) -> DataFrame:
        """All pairs so far, and unmatched left rows (``left``) or those of both sides (``full``).

        With ``ended`` no more messages will come, so those whose window is still open are
        unmatched too.
        """
        if how not in ("left", "full"):
            raise ValueError("how must be 'left' or 'full'")
        pairs = read_batches(spark, f"{self.path}/pairs", _PAIR).drop("batch_id")
        alone = self.unmatched(spark).drop("batch_id")
        if ended:
            clock = self._clock.latest(spark, self.checkpoint).first()
            if clock and clock.clock is not None:
                still_open = F.unix_micros("time") + self.within_seconds * 1_000_000 >= clock.clock
                recent = self._stored(spark).where(F.col("hour") >= self._open_since(clock.clock))
                alone = alone.union(recent.where(still_open).select(*alone.columns))
        out = pairs
        for own, other in (("left", "right"), ("right", "left"))[: 2 if how == "full" else 1]:
            rows = alone.where(F.col("side") == own).select(
                *(F.col(c).alias(f"{own}_{c}") for c in _COLUMNS),
                *(F.lit(None).cast(pairs.schema[f"{other}_{c}"].dataType).alias(f"{other}_{c}") for c in _COLUMNS),
            )
            ids = [f"{own}_partition", f"{own}_offset"]
            # A message with many partners goes to the join once.
            out = out.unionByName(rows.join(pairs.select(*ids).distinct(), ids, "left_anti"))
        return out
