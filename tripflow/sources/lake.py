"""The trip lake: monthly backfill, incremental loads, regrouping by service and
appends to warehouse tables.

A monthly file's rows always land in the partition of the file's own month, parsed from
its name, so a row dated in another month never overwrites that other month. Loads
overwrite only the partitions they write (dynamic partition overwrite), so a rerun of a
month, or a retry after a failure, leaves exactly one copy of each file's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.sources.files import read_feed

FILE_NAME = r"^([a-z]+)_tripdata_(\d{4})-(\d{2})"


def file_service(source_file: Column) -> Column:
    """The service in a monthly file name: the text before ``_tripdata``."""
    return F.nullif(F.regexp_extract(source_file, r"^(.*)_tripdata", 1), F.lit(""))


def file_year(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"_tripdata_(\d{4})-(\d{2})", 1).try_cast("int")


def file_month(source_file: Column) -> Column:
    return F.regexp_extract(source_file, r"_tripdata_(\d{4})-(\d{2})", 2).try_cast("int")


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def backfill(spark: SparkSession, sources: list[str], dst: str, service: str,
             schema: T.StructType, years, months) -> DataFrame:
    """Load the selected months of one service's monthly files into the lake at ``dst``.

    Files are read under the declared ``schema`` in one scan (CSV or Parquet; anything
    else is refused). Rows are written under ``service/year/month`` of their file;
    only those partitions are replaced. Returns the lake.
    """
    raw = read_feed(spark, sources, schema)
    label = F.col("source_file")
    selected = raw.withColumns(
        {"service": F.lit(service), "year": file_year(label), "month": file_month(label)}
    ).filter(
        (file_service(label) == service)
        & F.col("year").isin([int(y) for y in years])
        & F.col("month").isin([int(m) for m in months])
    )
    out = selected.select(*[f.name for f in schema.fields], "service", "year", "month")
    # Rows are clustered by their target partition before writing, so each task writes
    # few files; the time of the trip splits one very large month over several tasks.
    time = next(f.name for f in schema.fields if isinstance(f.dataType, T.TimestampType))
    out = out.repartitionByRange("service", "year", "month", time)
    _dynamic_overwrite(out, dst, ["service", "year", "month"])
    return spark.read.schema(out.schema).parquet(dst)


def ingest_new_files(spark: SparkSession, landed: DataFrame, lake: str,
                     label_col: str = "source_file") -> tuple[DataFrame, list[str]]:
    """Load only the files (values of ``label_col``) not loaded before into ``lake``.

    The lake is partitioned by file label and keeps a ledger of loaded labels under
    ``lake/_ledger``. Each run writes the new files' partitions (dynamic overwrite) and
    then records them. A run stopped between the two steps loads those files again on
    resume, replacing their partitions, so no file is lost or loaded twice.
    Returns (the lake, labels loaded by this run).
    """
    data, ledger = f"{lake}/data", f"{lake}/_ledger"
    incoming = landed.select(label_col).distinct()
    # An empty ledger is written once ("ignore" leaves an existing one untouched).
    spark.createDataFrame([], f"{label_col} string").write.mode("ignore").parquet(ledger)
    done = spark.read.parquet(ledger)
    # File labels are metadata (one per monthly file), small enough to list.
    new = [r[0] for r in incoming.join(done, label_col, "left_anti").collect()]
    if new:
        # Each input task writes its own files per label; no task gathers a whole file.
        rows = landed.filter(F.col(label_col).isin(new))
        _dynamic_overwrite(rows, data, [label_col])
        spark.createDataFrame([(n,) for n in new], f"{label_col} string").write.mode(
            "append"
        ).parquet(ledger)
    else:
        landed.limit(0).write.mode("ignore").partitionBy(label_col).parquet(data)
    return spark.read.schema(landed.schema).parquet(data), new


def watch_landing(spark: SparkSession, landing: str, schema: T.StructType, lake: str,
                  checkpoint: str, fmt: str = "csv", trigger: dict | None = None):
    """Load files as they arrive in ``landing`` into the lake, partitioned by file name.

    A file stream remembers every file it has committed in its checkpoint, so each run
    (``availableNow`` by default) loads only new files, and a stopped run resumes from
    the checkpoint without losing or repeating a file. Returns the started query.
    """
    reader = spark.readStream.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    rows = reader.format(fmt).load(landing).withColumn("source_file", F.col("_metadata.file_name"))
    return (
        rows.writeStream.format("parquet")
        .option("path", lake)
        .option("checkpointLocation", checkpoint)
        .partitionBy("source_file")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def reorganize_by_service(spark: SparkSession, sources: list[str], dst: str) -> DataFrame:
    """Regroup mixed monthly files into one folder per service under ``dst``.

    The sources are left in place. All rows of a service, from whichever sources, are written
    together under ``dst/service=<service>/source_file=<file>``, so a monthly file spread
    over several sources keeps every row and a rerun changes nothing. Returns, per file, its
    service and the number of rows written, counted from the written folders' partition
    columns.
    """
    by_service: dict[str, list[DataFrame]] = {}
    for path in sources:
        df = spark.read.parquet(path) if path.endswith(".parquet") else (
            spark.read.option("header", True).csv(path)
        )
        if "source_file" not in df.columns:
            df = df.withColumn("source_file", F.col("_metadata.file_name"))
        service = file_service(F.col("source_file"))
        for (name,) in df.select(service).where(service.isNotNull()).distinct().collect():
            by_service.setdefault(name, []).append(df.where(service == name))
    written = spark.createDataFrame([], "service string, source_file string, row_count bigint")
    for name, frames in by_service.items():
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        folder = f"{dst}/service={name}"
        _dynamic_overwrite(rows, folder, ["source_file"])
        counts = spark.read.parquet(folder).groupBy(F.col("source_file").cast("string")).agg(
            F.count(F.lit(1)).alias("row_count")
        )
        written = written.unionByName(counts.select(F.lit(name).alias("service"), "source_file", "row_count"))
    return written


def append_table(df: DataFrame, name: str) -> None:
    """Append a batch or report to a warehouse table (created on first use)."""
    df.write.mode("append").saveAsTable(name)
