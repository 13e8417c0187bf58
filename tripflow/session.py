"""Session settings every job relies on, and the shared storage root for job output."""

from __future__ import annotations

import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Settings that can change at runtime. Trip times are wall-clock values stored as UTC
# instants, so every job runs under UTC; AQE coalesces small shuffle partitions and
# splits skewed join partitions at runtime.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows can hold long texts, so batches for Python are bounded by size, not by count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume; returns the same session.

    The package's functions are also pickled by value, so pandas functions run by
    Python workers need no installed copy of the package on the executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules["tripflow"])
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write tables, lakes and stream checkpoints below it, so every executor can
    reach them and lineage can be cut by writing there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tripflow/{job}/{uuid.uuid4().hex}"
