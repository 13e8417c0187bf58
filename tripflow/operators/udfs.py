"""User functions: row functions through Arrow, and pandas models over batches."""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_scalar(df: DataFrame, fn: Callable, cols: list[str], return_type,
                 name: str) -> DataFrame:
    """Apply a user's Python function to each row's ``cols``; values cross by Arrow batch."""
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in cols]))


def score_batches(df: DataFrame, predict: Callable[[pd.DataFrame], pd.Series],
                  features: list[str], output: str,
                  output_type: T.DataType = T.DoubleType()) -> DataFrame:
    """Score each Arrow batch with a pandas model; input columns pass through.

    Only ``features`` are handed to the model, and batches stream through the worker, so
    a partition is never held whole in memory.
    """
    schema = T.StructType(df.schema.fields + [T.StructField(output, output_type, True)])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf[output] = predict(pdf[features])
            yield pdf

    return df.mapInPandas(run, schema)
