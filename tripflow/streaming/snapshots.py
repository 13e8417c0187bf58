"""State that a stream job hands from one micro-batch to the next, as small tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Snapshots:
    """A table that each micro-batch replaces.

    Two folders take turns: batch n reads what n - 1 wrote and overwrites what n - 2 wrote.
    So storage stays bounded, and a batch replayed after a restart finds its input unchanged.
    """

    path: str
    schema: str

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as it stood when batch ``batch_id`` began."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{(batch_id - 1) % 2}")

    def save(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{batch_id % 2}")

    def latest(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """The table after the last committed batch of the job with this checkpoint."""
        return self.before(spark, committed_batches(spark, checkpoint))


def committed_batches(spark: SparkSession, checkpoint: str) -> int:
    """How many micro-batches a job has committed, from its checkpoint."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(checkpoint)
    committed = F.regexp_extract("path", r"/commits/(\d+)$", 1)
    last = files.select(F.max(F.when(committed != "", committed.cast("bigint")))).first()[0]
    return 0 if last is None else last + 1


def start_batches(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Run ``step`` on every micro-batch; its writes must be safe to repeat."""
    return (
        stream.writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Everything that micro-batches wrote to ``batch_id=<n>`` folders below ``path``."""
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path)


def prepare(spark: SparkSession, path: str, schema: str) -> None:
    """Make ``path`` readable before any batch has written to it."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
