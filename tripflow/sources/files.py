"""Delimited-text and Parquet files: typed reads, schema inference and sized writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TEXT_SUFFIXES = (".csv", ".csv.gz", ".txt", ".txt.gz", ".tsv", ".tsv.gz")
PARQUET_SUFFIXES = (".parquet",)
# Lossless timestamp text for delimited files (microseconds kept).
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def file_format(path: str) -> str:
    """``csv`` or ``parquet`` by the path's suffix; any other file is refused."""
    name = path.rstrip("/").lower()
    if name.endswith(TEXT_SUFFIXES):
        return "csv"
    if name.endswith(PARQUET_SUFFIXES):
        return "parquet"
    raise ValueError(f"refusing {path!r}: only delimited text or Parquet files are loaded")


def read_csv(spark: SparkSession, paths, schema: T.StructType, sep: str = ",",
             encoding: str = "UTF-8") -> DataFrame:
    """Headered CSV, plain or gzip, under a declared schema (never inferred).

    ``windows-1252`` input needs ``spark.sql.legacy.javaCharsets=true``.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("timestampFormat", CSV_TIME_FORMAT)
        .option("mode", "PERMISSIVE")
        .csv(paths)
    )


def read_parquet(spark: SparkSession, *globs: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan many Parquet files or globs in one read; a declared schema is optional."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*globs)


def read_feed(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """Read monthly files of one feed under ``schema``, CSV or Parquet by suffix.

    Each row carries ``source_file``: the file's own label column when it has one,
    else the name of the file it was read from.
    """
    formats = {file_format(p) for p in paths}
    if len(formats) != 1:
        raise ValueError("read one format at a time")
    fmt = formats.pop()
    if fmt == "parquet":
        df = spark.read.parquet(*paths)
        has_label = "source_file" in df.columns
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
        label = F.col("source_file") if has_label else F.col("_metadata.file_name")
        return df.select(*cols, label.alias("source_file"))
    df = read_csv(spark, paths, schema)
    return df.select(*df.columns, F.col("_metadata.file_name").alias("source_file"))


# What a column of text may hold, narrowest first; the first type that fits all its values wins.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "boolean")


def infer_schema(spark: SparkSession, path: str, sampling_ratio: float = 0.1,
                 sep: str = ",") -> tuple[DataFrame, str]:
    """Infer column types of delimited files from a sample of their rows.

    Each task finds which types fit its own values, and the findings are merged as an
    aggregate, so no file, task or driver sees all rows. A column that fits no type, or holds
    nothing but empty fields, is text. Returns (one row per column with its position, name and
    type, the DDL text).
    """
    text = spark.read.option("header", True).option("sep", sep).csv(path)
    rows = text.sample(sampling_ratio, seed=0) if sampling_ratio < 1 else text

    def fits(column: str, kind: str) -> Column:
        value = F.col(f"`{column}`")
        if kind == "boolean":
            return F.bool_and(F.lower(value).isin("true", "false"))
        parsed = F.try_to_timestamp(value, F.lit(CSV_TIME_FORMAT)) if kind == "timestamp" else value.try_cast(kind)
        return F.bool_and(F.when(value.isNotNull(), parsed.isNotNull()))

    found = rows.agg(*(
        fits(column, kind).alias(f"{i}_{kind}") for i, column in enumerate(text.columns) for kind in INFERRED_TYPES
    )).first()
    types = [next((k for k in INFERRED_TYPES if found[f"{i}_{k}"]), "string") for i in range(len(text.columns))]
    columns = spark.createDataFrame(
        [(i, name, kind) for i, (name, kind) in enumerate(zip(text.columns, types), 1)],
        "ordinal int, column_name string, data_type string",
    )
    schema = T.StructType([T.StructField(name, T._parse_datatype_string(kind)) for name, kind in zip(text.columns, types)])
    return columns, schema.toDDL()


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  compression: str = "snappy", partition_by=None) -> None:
    """Write Parquet; an existing target is an error unless ``mode`` says otherwise."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_sized(df: DataFrame, path: str, n_files: int, mode: str = "errorifexists",
                fmt: str = "parquet") -> None:
    """Spread the output over exactly ``n_files`` files (one for a compact report).

    ``repartition`` adds a shuffle boundary, so the work before it keeps its full
    parallelism; only the finished rows are regrouped into ``n_files`` tasks.
    """
    df.repartition(n_files).write.mode(mode).format(fmt).save(path)


def write_csv(df: DataFrame, path: str, compression: str = "gzip", mode: str = "errorifexists",
              partition_by=None) -> None:
    """Headered delimited text; blanks and case are kept, NULL and empty text are empty."""
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("compression", compression)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("timestampFormat", CSV_TIME_FORMAT)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: T.StructType,
                   n_files: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Convert raw delimited files to typed Parquet; other inputs are refused."""
    if file_format(src) != "csv":
        raise ValueError(f"refusing {src!r}: not delimited text")
    df = read_csv(spark, src, schema)
    if n_files:
        df = df.repartition(n_files)
    df.write.mode(mode).parquet(dst)
    return spark.read.parquet(dst)


def cut_lineage(df: DataFrame, job: str, **options) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder of the shared root and read it back.

    Later reads start from the stored rows, so a lost executor recomputes nothing before
    this point, and the rows are computed once (a reliable ``checkpoint()`` computes them
    a second time to write them unless they were cached). ``options`` are the writer's.
    """
    from tripflow.session import run_dir

    path = f"{run_dir(df.sparkSession, job)}/data"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
