"""Stream transforms: re-keying, branching, running and windowed counts, sessions,
timed joins, stream-table enrichment and compaction."""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.operators.joins import bounded_small


def rekey(df: DataFrame, key_expr: Column) -> DataFrame:
    """Replace the message key by a payload field; Spark plans any shuffle it needs."""
    return df.withColumn("key", key_expr.cast("string"))


def branch(df: DataFrame, predicate: Column, high: str, low: str,
           name: str = "target_topic") -> DataFrame:
    """Route each row to ``high`` where ``predicate`` holds, else to ``low``; one query."""
    return df.withColumn(name, F.when(predicate, F.lit(high)).otherwise(F.lit(low)))


def running_count(df: DataFrame, keys: list[str], where: Column | None = None,
                  name: str = "count") -> DataFrame:
    """Unbounded count per key; in a stream, emitted in update or complete mode."""
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def count_changelog(df: DataFrame, key: str = "key") -> DataFrame:
    """Per key, a new count for every message (1, then 2, ...) in offset order.

    A streaming aggregate emits once per key per batch; this keeps the count in keyed
    state and emits one row per message. Only the count is kept per key, and each batch
    hands a key's new messages to pandas, so memory follows the batch size.
    """

    def step(k, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = state.get[0] if state.exists else 0
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["partition", "offset"])
        counts = seen + pd.Series(range(1, len(pdf) + 1), index=pdf.index, dtype="int64")
        state.update((int(counts.iloc[-1]),))
        yield pd.DataFrame(
            {"partition": pdf["partition"], "offset": pdf["offset"], "key": k[0], "count": counts}
        )

    return df.select("partition", "offset", F.col(key).cast("string").alias("key")).groupBy(
        "key"
    ).applyInPandasWithState(
        step, CHANGELOG_SCHEMA, "count long", "append", GroupStateTimeout.NoTimeout
    )


def tumbling_count(df: DataFrame, key: str, time_col: str, size: str,
                   grace: str | None = None) -> DataFrame:
    """Count per key in tumbling windows of ``size``; ``grace`` bounds lateness."""
    if grace is not None:
        df = df.withWatermark(time_col, grace)
    return df.groupBy(key, F.window(time_col, size).alias("window")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")


def sliding_count(df: DataFrame, key: str, time_col: str, size: str, slide: str,
                  grace: str | None = None) -> DataFrame:
    """Count per key in windows of ``size`` starting every ``slide``."""
    if grace is not None:
        df = df.withWatermark(time_col, grace)
    return df.groupBy(key, F.window(time_col, size, slide).alias("window")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(key, F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")


def session_count(df: DataFrame, key: str, time_col: str, gap: str,
                  grace: str | None = None) -> DataFrame:
    """Count per key in activity sessions closing after ``gap`` without a message.

    A session ends at its last message plus the gap. In a stream use append or complete
    mode (update mode is not supported for sessions).
    """
    if grace is not None:
        df = df.withWatermark(time_col, grace)
    return df.groupBy(key, F.session_window(time_col, gap).alias("session")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(
        key, F.col("session.start").alias("session_start"), F.col("session.end").alias("session_end"),
        "count",
    )


def _time_buckets(ts: Column, width_seconds: int) -> Column:
    return F.floor(F.unix_seconds(ts) / width_seconds)


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within_seconds: int, how: str = "inner",
                  left_grace: str | None = None, right_grace: str | None = None) -> DataFrame:
    """Join rows with equal keys whose times differ by at most ``within_seconds``.

    Time is cut into buckets as wide as the bound; each right row stands in its own and the
    two neighbouring buckets, so a busy key is compared only with nearby rows, never with
    all of its rows. Works on batch and streaming frames (with ``*_grace`` watermarks
    bounding join state). ``how`` is ``inner``, ``left`` or ``full``; an unmatched row
    appears once, with NULL in the other side's columns, in a stream after its window has
    closed. For batch frames, ``left_anti`` gives the left rows without a match and forms no
    pairs. Column names of the two sides must differ.
    """
    if how not in ("inner", "left", "full", "left_anti"):
        raise ValueError("how must be 'inner', 'left', 'full' or 'left_anti'")
    if left_grace is not None:
        left = left.withWatermark(left_time, left_grace)
    if right_grace is not None:
        right = right.withWatermark(right_time, right_grace)
    lb = left.withColumn("_bucket", _time_buckets(F.col(left_time), within_seconds))
    near = [_time_buckets(F.col(right_time), within_seconds) + d for d in (-1, 0, 1)]
    rb = right.withColumn("_near_bucket", F.explode(F.array(*near)))
    bound = F.expr(f"INTERVAL {within_seconds} SECONDS")
    cond = (
        (lb[left_key] == rb[right_key])
        & (lb["_bucket"] == rb["_near_bucket"])
        & (rb[right_time] >= lb[left_time] - bound)
        & (rb[right_time] <= lb[left_time] + bound)
    )
    joined = lb.join(rb, cond, "left" if how == "full" else how).drop("_bucket", "_near_bucket")
    if how != "full":
        return joined
    # Right rows stand in three buckets each, so those without a match come from the join
    # with the sides swapped, where they stand in one.
    swapped = interval_join(right, left, right_key, left_key, right_time, left_time, within_seconds, "left")
    return joined.unionByName(swapped.filter(F.col(left_time).isNull()))


def enrich_stream(stream: DataFrame, table: DataFrame, stream_key: str, table_key: str,
                  how: str = "left") -> DataFrame:
    """Join a stream to a small table; the table is broadcast after its size check."""
    small = bounded_small(table)
    return stream.join(small, stream[stream_key] == small[table_key], how)


def latest_by_key(df: DataFrame, key: str, order_by: list[str], keep: list[str],
                  deleted_when_null: str | None = None) -> DataFrame:
    """Compact a log to its current value per key: the row with the greatest ``order_by``.

    With ``deleted_when_null``, a key whose current value is NULL is removed (a
    tombstone). A max-by aggregate, combined map-side, so a hot key is reduced early.
    """
    latest = df.groupBy(key).agg(
        F.max_by(F.struct(*keep), F.struct(*order_by)).alias("_cur")
    ).select(key, *[F.col(f"_cur.{c}").alias(c) for c in keep])
    if deleted_when_null:
        latest = latest.filter(F.col(deleted_when_null).isNotNull())
    return latest


def join_latest(left: DataFrame, right: DataFrame, key: str, order_by: list[str],
                left_keep: dict[str, str], right_keep: dict[str, str], how: str = "inner",
                deleted_when_null: str | None = None) -> DataFrame:
    """Join two changelogs by their current value per key (an unwindowed table join).

    Each side is compacted with ``latest_by_key``; ``*_keep`` map kept columns to output
    names. In a stream, call it inside ``foreachBatch`` on the compacted tables.
    """
    def side(df, keep):
        latest = latest_by_key(df, key, order_by, list(keep), deleted_when_null=deleted_when_null)
        return latest.select(key, *[F.col(c).alias(out) for c, out in keep.items()])

    return side(left, left_keep).join(side(right, right_keep), key, how)


def dedupe_stream(df: DataFrame, ids: list[str], time_col: str, within: str) -> DataFrame:
    """Process a re-sent record once: drop repeats of ``ids`` within ``within`` of the
    first kept one (state expires with the watermark)."""
    return df.withWatermark(time_col, within).dropDuplicatesWithinWatermark(ids)
