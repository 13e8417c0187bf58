"""Data-quality checks.

The ``check_*`` functions return offending rows (no rows means a pass). For a report, a
``Check`` pairs a frame with an aggregate counting its failures; ``run_checks`` counts the
checks that share a frame in one pass and returns one row per check with the failure
count, severity and status.
"""

from __future__ import annotations

from dataclasses import dataclass
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def check_relationship(df: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Rows whose non-NULL ``col`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    return df.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )


def check_accepted(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct non-NULL values of ``col`` outside ``values``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(values))).select(col).distinct()


def check_freshness(df: DataFrame, loaded_at: str, as_of: str, max_age_seconds: int,
                    source: str) -> DataFrame:
    """One row: the newest load not after ``as_of``, its age, and ``pass`` or ``error``."""
    as_of_ts = F.to_timestamp(F.lit(as_of))
    newest = df.filter(F.col(loaded_at) <= as_of_ts).agg(F.max(loaded_at).alias("max_loaded_at"))
    age = (F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("max_loaded_at"))).cast("bigint")
    return newest.select(
        F.lit(source).alias("source"),
        "max_loaded_at",
        age.alias("age_seconds"),
        F.when(age.isNull() | (age > max_age_seconds), "error").otherwise("pass").alias("status"),
    )


@dataclass(frozen=True, eq=False)
class Check:
    """A named check: ``failures`` is an aggregate over ``frame`` giving its failure count.

    Checks over the same frame object are counted together in one aggregate pass.
    """

    model: str
    column_name: str
    test: str
    severity: str
    frame: DataFrame
    failures: Column


def unique_check(model: str, df: DataFrame, col: str, severity: str) -> Check:
    """Distinct non-NULL values of ``col`` occurring more than once."""
    return Check(model, col, "unique", severity, check_unique(df, col), F.count(F.lit(1)))


def not_null_check(model: str, frame: DataFrame, col: str, severity: str) -> Check:
    """Rows where ``col`` is NULL."""
    return Check(model, col, "not_null", severity, frame, F.count_if(F.col(col).isNull()))


def accepted_check(model: str, frame: DataFrame, col: str, values, severity: str) -> Check:
    """Distinct non-NULL values of ``col`` outside ``values``."""
    outside = F.col(col).isNotNull() & ~F.col(col).isin(list(values))
    return Check(model, col, "accepted_values", severity, frame,
                 F.count_distinct(F.when(outside, F.col(col))))


def with_parent_flags(df: DataFrame, parent: DataFrame, field: str, cols: list[str]) -> DataFrame:
    """``df`` plus ``_has_parent_<col>`` per column: whether its value matches a parent key.

    The parent's distinct keys are joined after a size check (broadcast when small), so
    several relationship checks share one pass over ``df``.
    """
    from tripflow.operators.joins import bounded_small

    keys = parent.select(F.col(field).alias("_key")).filter(F.col("_key").isNotNull()).distinct()
    keys = bounded_small(keys.withColumn("_hit", F.lit(True)))
    out = df
    for c in cols:
        side = keys.select(F.col("_key").alias(f"_key_{c}"), F.col("_hit").alias(f"_has_parent_{c}"))
        out = out.join(side, out[c] == side[f"_key_{c}"], "left").drop(f"_key_{c}")
    return out


def relationship_check(model: str, flagged: DataFrame, col: str, severity: str) -> Check:
    """Rows whose non-NULL ``col`` matches no parent key (``flagged`` from
    ``with_parent_flags``)."""
    missing = F.col(col).isNotNull() & F.col(f"_has_parent_{col}").isNull()
    return Check(model, col, "relationships", severity, flagged, F.count_if(missing))


class DataTestFailure(RuntimeError):
    """Raised when a check of severity ``error`` finds failures."""


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("test", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def run_checks(spark: SparkSession, checks: list[Check], fail_on_error: bool = True) -> DataFrame:
    """Count each check's failures; one report row per check.

    Checks sharing a frame are counted in a single aggregate pass over it. ``status`` is
    ``pass`` for no failures, else ``warn`` or ``fail`` by severity. With
    ``fail_on_error`` an error-severity failure raises ``DataTestFailure`` after every
    check has been counted.
    """
    groups: dict[int, tuple[DataFrame, list[int]]] = {}
    for i, c in enumerate(checks):
        groups.setdefault(id(c.frame), (c.frame, []))[1].append(i)
    counts: dict[int, int] = {}
    for frame, members in groups.values():
        # One row of counts per frame; only these numbers reach the driver.
        row = frame.agg(*[checks[i].failures.alias(f"c{i}") for i in members]).first()
        for i in members:
            counts[i] = int(row[f"c{i}"] or 0)
    rows = []
    for i, c in enumerate(checks):
        n = counts[i]
        status = "pass" if n == 0 else ("fail" if c.severity == "error" else "warn")
        rows.append((c.model, c.column_name, c.test, c.severity, n, status))
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    if fail_on_error:
        raise_on_error(report)
    return report


def raise_on_error(report: DataFrame) -> None:
    """Raise ``DataTestFailure`` if the report holds an error-severity failure."""
    failed = report.filter(F.col("status") == "fail").collect()
    if failed:
        names = ", ".join(f"{r.model}.{r.column_name} {r.test}" for r in failed)
        raise DataTestFailure(f"error-severity data tests failed: {names}")


def profile_missing(df: DataFrame, keys, col: str) -> DataFrame:
    """Per group: rows, NULL, zero and non-NULL counts of ``col``, and rows left after
    dropping zeros (NULLs kept) and zeros after filling NULLs with 0; one pass."""
    rows = F.count(F.lit(1))
    nulls = F.count_if(F.col(col).isNull())
    zeros = F.count_if(F.col(col) == 0)
    return df.groupBy(*keys).agg(
        rows.alias("rows"),
        nulls.alias(f"{_short(col)}_null"),
        zeros.alias(f"{_short(col)}_zero"),
        F.count(col).alias(f"{_short(col)}_present"),
        (rows - zeros).alias("rows_after_drop"),
        (zeros + nulls).alias("filled_zero"),
    )


def _short(col: str) -> str:
    return col.split("_")[0]


def load_audit(df: DataFrame, period: Column, name: str = "period") -> DataFrame:
    """Rows per period plus a grand-total row with a NULL period (a rollup)."""
    return df.select(period.alias(name)).rollup(name).agg(F.count(F.lit(1)).alias("rows"))
