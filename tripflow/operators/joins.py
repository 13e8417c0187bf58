"""Joins: bounded lookups, the two-role zone join, full alignment and null-aware NOT IN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup side is broadcast only when it has at most this many rows; larger sides
# fall back to a shuffled join that AQE may still convert at runtime.
BROADCAST_MAX_ROWS = 100_000


def bounded_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``dim`` with a broadcast hint if it has at most ``max_rows`` rows, else unchanged.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded too.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def lookup(fact: DataFrame, dim: DataFrame, left_key: str, right_key: str,
           how: str = "inner") -> DataFrame:
    """Equi-join a fact to a small dimension on ``left_key = right_key``."""
    small = bounded_small(dim)
    return fact.join(small, fact[left_key] == small[right_key], how)


def with_zones(trips: DataFrame, zones: DataFrame, pickup_col: str, dropoff_col: str,
               how: str = "inner", attrs: dict[str, str] | None = None,
               zone_key: str = "locationid") -> DataFrame:
    """Join the zone dimension twice, once per role, adding ``pickup_*`` and ``dropoff_*``.

    ``attrs`` maps zone columns to output suffixes (default borough and zone). The zone
    side is renamed before joining, so its names never clash with the trip columns.
    """
    attrs = attrs or {"borough": "borough", "zone": "zone"}
    out = trips
    for role, key in (("pickup", pickup_col), ("dropoff", dropoff_col)):
        side = zones.select(
            F.col(zone_key).alias(f"_{role}_key"),
            *[F.col(src).alias(f"{role}_{dst}") for src, dst in attrs.items()],
        )
        side = bounded_small(side)
        out = out.join(side, out[key] == side[f"_{role}_key"], how).drop(f"_{role}_key")
    return out


def align(left: DataFrame, right: DataFrame, keys: list[str],
          prefixes: tuple[str, str]) -> DataFrame:
    """Full outer join of two aggregates on ``keys``; value columns get the prefixes.

    A key present on one side only keeps NULL values for the other side.
    """
    def rename(df, prefix):
        return df.select(*keys, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c not in keys])

    return rename(left, prefixes[0]).join(rename(right, prefixes[1]), keys, "full")


def not_in(df: DataFrame, col: str, other: DataFrame, other_col: str) -> DataFrame:
    """Rows whose ``col`` is NOT IN ``other.other_col`` under SQL rules.

    A NULL ``col`` never qualifies, and one NULL in ``other`` empties the result; Spark
    plans this as a null-aware anti join.
    """
    return df.sparkSession.sql(
        f"SELECT * FROM {{left}} WHERE `{col}` NOT IN (SELECT `{other_col}` FROM {{right}})",
        left=df,
        right=other,
    )
