"""Processing a re-sent message once, within a stream.

A copy is dropped if it comes within some time of the last kept one, in order of message time.
Messages arrive out of that order, so each waits until the latest message time has passed its
own by the longest delay. State holds the waiting rows and, per content, the last kept time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.sequences import keep_spaced
from tripflow.streaming.snapshots import Snapshots, start_batches

_ROW = "digest binary, partition int, offset bigint, timestamp timestamp"


def content_digest(*columns: str) -> Column:
    """A fixed-size stand-in for binary columns, NULL and empty told apart."""
    parts = [
        F.coalesce(F.concat(F.octet_length(c).cast("string").cast("binary"), F.lit(b":"), F.col(c)), F.lit(b"-"))
        for c in columns
    ]
    return F.unhex(F.sha2(F.concat(*parts), 256))


@dataclass(frozen=True)
class OnceOnly:
    """Keeps the first of equal messages and each that follows the last kept one by more than
    ``within_seconds``.

    ``extra`` declares further columns that rows carry along. ``delay_seconds`` is how much
    older than the latest message one may be; an even older one is judged when it comes. The
    job owns the folders ``path`` and ``checkpoint``.
    """

    path: str
    checkpoint: str
    within_seconds: int
    delay_seconds: int
    extra: str

    @property
    def _waiting(self) -> Snapshots:
        return Snapshots(f"{self.path}/waiting", f"{_ROW}, {self.extra}")

    @property
    def _last_kept(self) -> Snapshots:
        return Snapshots(f"{self.path}/last_kept", "digest binary, timestamp timestamp")

    @property
    def _clock(self) -> Snapshots:
        return Snapshots(f"{self.path}/clock", "clock timestamp")

    def _decide(self, ready: DataFrame, last_kept: DataFrame) -> DataFrame:
        """The rows to keep. The last kept row of each content leads its group, without an offset."""
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in ready.schema if f.name not in ("digest", "timestamp")]
        leads = last_kept.select("digest", "timestamp", *nulls).select(*ready.columns)
        return keep_spaced(ready.union(leads), ["digest"], ["timestamp", "partition", "offset"], "timestamp", self.within_seconds)

    def start(self, messages: DataFrame, use: Callable[[DataFrame, int], None], trigger: dict | None = None) -> StreamingQuery:
        """Pass the kept rows of ``digest, partition, offset, timestamp`` and the extra columns to
        ``use(rows, batch_id)``, whose writes must be safe to repeat."""

        def step(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            clock = self._clock.before(spark, batch_id).union(batch.agg(F.max("timestamp"))).agg(F.max("clock").alias("clock"))
            self._clock.save(clock, batch_id)
            latest = self._clock.before(spark, batch_id + 1).first().clock
            ready = F.col("timestamp") < F.lit(latest).cast("timestamp") - F.make_dt_interval(secs=F.lit(self.delay_seconds))
            ready = F.coalesce(ready, F.lit(False))
            rows = self._waiting.before(spark, batch_id).union(batch)
            self._waiting.save(rows.where(~ready), batch_id)
            decided = f"{self.path}/decided/{batch_id % 2}"
            self._decide(rows.where(ready), self._last_kept.before(spark, batch_id)).write.mode("overwrite").parquet(decided)
            kept = spark.read.schema(rows.schema).parquet(decided)
            # A copy yet to be judged is at most this old, so older entries can go.
            needed = F.col("timestamp") >= F.lit(latest).cast("timestamp") - F.make_dt_interval(
                secs=F.lit(self.delay_seconds + self.within_seconds)
            )
            self._last_kept.save(kept.groupBy("digest").agg(F.max("timestamp").alias("timestamp")).where(needed), batch_id)
            use(kept.where("offset is not null"), batch_id)

        return start_batches(messages, step, self.checkpoint, trigger)

    def rest(self, spark: SparkSession) -> DataFrame:
        """Rows to keep among those still waiting, if no more messages come."""
        decided = self._decide(self._waiting.latest(spark, self.checkpoint), self._last_kept.latest(spark, self.checkpoint))
        return decided.where("offset is not null")
