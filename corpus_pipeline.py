"""Cleans the document table and encodes what is left for training a language model.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is stored as Parquet
and read again as the next stage's documents. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm import decontamination, pieces, simhash, suffix_runs, toxicity
from tripflow.sources.files import cut_lineage
from tripflow.sources.tables import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    model = toxicity.fit_tables(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
    return toxicity.remove_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that stand elsewhere too; drop documents with nothing else."""
    return suffix_runs.remove_repeats(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items; drop documents that are mostly made of them."""
    return decontamination.remove_passages(docs, load(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each remaining document."""
    model = pieces.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
