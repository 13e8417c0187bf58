"""Read-only objects that every task needs: models, tries, encoders."""

from __future__ import annotations

import ctypes
import gc
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession


class Shared:
    """A broadcast object that workers can load without an installed copy of its class.

    It is loaded once in each Python worker and stays there over all tasks the worker runs.
    """

    def __init__(self, spark: SparkSession, value: Any):
        self._bytes = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> Any:
        if not hasattr(self._bytes, "loaded"):
            return_freed_memory()
            self._bytes.loaded = cloudpickle.loads(self._bytes.value)
        return self._bytes.loaded


def return_freed_memory() -> None:
    """Hand memory that earlier stages freed in this worker back to the system.

    Workers live on from stage to stage, and the allocators keep freed memory for reuse.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU C library has it
    if trim:
        trim(0)
