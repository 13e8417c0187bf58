"""Catalog tables: external, partitioned and clustered tables, partition statistics and
expiry, row deletes, upserts and table descriptions.

Tables are plain Parquet, so deletes and merges rewrite files: the new content is
written to a staging folder first and then swapped in, touching only the partitions
that change.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sources.files import cut_lineage

def ensure_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")


def external_table(spark: SparkSession, name: str, fmt: str, uris: list[str]) -> DataFrame:
    """Make files queryable in place: a table over one location, a view over several."""
    if len(uris) == 1:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        options = "OPTIONS (header 'true')" if fmt == "csv" else ""
        spark.sql(f"CREATE TABLE {name} USING {fmt} {options} LOCATION '{uris[0]}'")
        return spark.table(name)
    df = spark.read.format(fmt).load(uris)
    df.createOrReplaceTempView(name.split(".")[-1])
    return df


def replace_table(df: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Create or replace a table from a query."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def run_sql(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run SQL over named frames: ``{name}`` placeholders in ``query`` refer to them.

    CTEs, aliases and ordinals are plain Spark SQL; no temporary view outlives the call.
    """
    return spark.sql(query, **frames)


def materialize(df: DataFrame, name: str, kind: str = "view") -> DataFrame:
    """Keep a model as a temporary view, a table (replaced on rerun), or inline (the lazy
    frame itself, planned into whatever reads it)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        df.write.mode("overwrite").saveAsTable(name)
        return df.sparkSession.table(name)
    if kind == "inline":
        return df
    raise ValueError(f"unknown materialization {kind!r}")


def partition_key(kind: str, col: str, start: int = 0, step: int = 1,
                  buckets: int = 1, load_date: str | None = None) -> Column:
    """An integer-range, load-time or hash-bucket partition value for ``col``."""
    c = F.col(col)
    if kind == "range":
        return F.floor((c - start) / step).cast("int")
    if kind == "hash":
        return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("int")
    if kind == "load_time":
        return F.to_date(F.lit(load_date)) if load_date else F.current_date()
    raise ValueError(f"unknown partition kind {kind!r}")



def time_partition(ts_col: str, grain: str = "day") -> Column:
    """Partition value of a timestamp: its date, or its hour/month/year start."""
    if grain == "day":
        return F.to_date(F.col(ts_col))
    return F.date_trunc(grain, F.col(ts_col))


def clustered(df: DataFrame, part_col: str, cluster_by: list[str],
              tie_break: list[str] | None = None) -> DataFrame:
    """``df`` dealt out for writing by ``part_col``, ordered by ``cluster_by`` inside each partition.

    Rows are range-partitioned on the partition column, the clustering columns and a
    tie-break, so one very large partition value is still split over many tasks, and
    each written file covers a narrow range of the clustering columns (tight Parquet
    min/max statistics for block skipping).
    """
    keys = [part_col, *cluster_by, *(tie_break or [])]
    return df.repartitionByRange(*keys).sortWithinPartitions(part_col, *cluster_by)


def clustered_table(df: DataFrame, name: str, part_col: str, cluster_by: list[str],
                    tie_break: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a table partitioned and ordered by ``clustered``; rerun it to recluster."""
    laid_out = clustered(df, part_col, cluster_by, tie_break)
    laid_out.write.mode("overwrite").partitionBy(part_col).saveAsTable(name)
    return df.sparkSession.table(name)


def register_partitioned(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Make a stored folder of partitions a table; dropping the table leaves the folder."""
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"MSCK REPAIR TABLE {name}")
    return spark.table(name)


def partitioned_table(df: DataFrame, name: str, ts_col: str, grain: str = "day",
                      part_col: str = "pickup_date") -> DataFrame:
    """Partition a table by the day (default), hour, month or year of ``ts_col``."""
    with_part = df.withColumn(part_col, time_partition(ts_col, grain))
    return clustered_table(with_part, name, part_col, [], tie_break=[ts_col])


def scan_range(spark: SparkSession, table: str, part_col: str, start: str, end: str,
               ts_col: str | None = None, require_filter: bool = True) -> DataFrame:
    """Rows of the day partitions in [start, end]; the filter names the partition column,
    so only those partitions are listed and read. A timestamp filter alone would not prune.
    """
    if require_filter and (start is None or end is None):
        raise ValueError("an unbounded scan of a partitioned table is refused")
    df = spark.table(table).filter(
        (F.col(part_col) >= F.to_date(F.lit(start))) & (F.col(part_col) <= F.to_date(F.lit(end)))
    )
    if ts_col:
        df = df.filter(
            (F.col(ts_col) >= F.to_timestamp(F.lit(start)))
            & (F.col(ts_col) < F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp"))
        )
    return df


def partition_stats(spark: SparkSession, table: str, part_col: str, label: str) -> DataFrame:
    """``table_name, partition_id, total_rows`` per partition, largest first.

    Only the partition column is read, so the scan touches no data columns.
    """
    return (
        spark.table(table)
        .groupBy(part_col)
        .agg(F.count(F.lit(1)).alias("total_rows"))
        .select(
            F.lit(label).alias("table_name"),
            F.date_format(part_col, "yyyyMMdd").alias("partition_id"),
            "total_rows",
        )
        .orderBy(F.desc("total_rows"), F.asc("partition_id"))
    )


def list_partitions(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """The table's partition specs from the catalog (one entry per partition)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = {}
        for part in row[0].split("/"):
            k, v = part.split("=", 1)
            spec[k] = v
        out.append(spec)
    return out


def drop_partitions(spark: SparkSession, table: str, part_col: str, values: list[str], batch: int = 100) -> None:
    """Drop the partitions of these values, ``batch`` at a time; absent ones are passed over."""
    for start in range(0, len(values), batch):
        specs = ", ".join(f"PARTITION ({part_col}='{v}')" for v in values[start:start + batch])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions that ``df`` has rows for; all others keep their files.

    ``df`` may read the table: its files are replaced only once all new ones are written.
    """
    spark = df.sparkSession
    setting = "spark.sql.sources.partitionOverwriteMode"
    earlier = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set(setting, earlier)


def expire_partitions(spark: SparkSession, table: str, part_col: str, days: int,
                      as_of: str, batch: int = 100) -> list[str]:
    """Drop day partitions older than ``as_of`` minus ``days``; their files are deleted.

    The partition list comes from the catalog (one entry per day, not per row), and
    partitions are dropped ``batch`` at a time. Returns the dropped partition values.
    """
    cutoff = spark.sql(f"SELECT CAST(date_sub(DATE '{as_of}', {int(days)}) AS STRING)").first()[0]
    dropped = [
        spec[part_col]
        for spec in list_partitions(spark, table)
        if spec[part_col] != "__HIVE_DEFAULT_PARTITION__" and spec[part_col] < cutoff
    ]
    drop_partitions(spark, table, part_col, dropped, batch)
    return dropped


def delete_where(spark: SparkSession, table: str, predicate: Column, staging_root: str) -> DataFrame:
    """Remove rows where ``predicate`` is true (NULL keeps the row) by rewriting the table.

    The remaining rows are written to a staging folder first, since a table cannot be
    overwritten while it is being read, and then copied back over the table.
    """
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    spark.table(table).filter(~F.coalesce(predicate, F.lit(False))).write.parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").insertInto(table, overwrite=True)
    return spark.table(table)


def upsert(spark: SparkSession, table: str, updates: DataFrame, keys: list[str],
           part_cols: list[str]) -> DataFrame:
    """Merge ``updates`` into a partitioned table: rows whose keys appear in the updates are
    replaced whole, and new keys are added.

    Updates that the table holds already are set aside first. Only partitions with a changed
    or new row are rewritten, so merging the same updates again leaves every file in place.
    With a hash bucket of the key as second partition column, a few late rows rewrite a few
    buckets of their partition instead of all of it.

    Table and updates hold one row per key, and a key must always map to the same partition.
    A null key equals another null key.
    """
    target = spark.table(table)
    part = F.concat_ws("/", *part_cols)

    def stored_with(rows: DataFrame) -> tuple[list[str], DataFrame]:
        """The partitions that rows belong to, and what the table holds there; no others are read."""
        parts = [r[0] for r in rows.select(part).distinct().collect()]
        return parts, target.where(part.isin(parts))

    def without(rows: DataFrame, other: DataFrame, rest: list[str]) -> DataFrame:
        """Rows that ``other`` has no row for with the same keys and the same ``rest``."""
        other = other.select(*(F.col(c).alias(f"other_{c}") for c in [*keys, *rest]))
        same = [rows[c].eqNullSafe(other[f"other_{c}"]) for c in keys]
        if rest:  # compared as one value: a join on each of many columns costs far more
            same.append(F.struct(*(rows[c] for c in rest)).eqNullSafe(F.struct(*(other[f"other_{c}"] for c in rest))))
        return rows.join(other, same, "left_anti")

    given = cut_lineage(updates.select(*target.columns), "updates")
    others = [c for c in target.columns if c not in keys]
    changed = cut_lineage(without(given, stored_with(given)[1], others), "updates")
    parts, stored = stored_with(changed)
    if parts:
        merged = without(stored, changed, []).unionByName(changed)
        overwrite_partitions(merged.hint("rebalance", *(F.col(c) for c in part_cols)), table)
    return spark.table(table)


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per (table, column): position, name, short type and the table's row count.

    The column list comes from the catalog; row counts are one aggregate per table.
    """
    meta = []
    counts = None
    for t in spark.catalog.listTables(database):
        if t.isTemporary:
            continue
        full = f"`{database}`.`{t.name}`"
        for i, f in enumerate(spark.table(full).schema.fields):
            meta.append((t.name, i + 1, f.name, f.dataType.simpleString()))
        c = spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t.name).alias("table_name"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    cols = spark.createDataFrame(meta, "table_name string, ordinal int, column_name string, data_type string")
    return cols.join(counts, "table_name", "left").select(
        "table_name", "ordinal", "column_name", "data_type", "row_count"
    )
