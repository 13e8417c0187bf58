"""Time columns: parsing, truncation, calendar parts, labels and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fmt: str = TIME_FORMAT, strict: bool = False) -> Column:
    """Parse text to a timestamp; bad text gives NULL unless ``strict``."""
    return F.to_timestamp(_col(c), fmt) if strict else F.try_to_timestamp(_col(c), F.lit(fmt))


def day_of(c) -> Column:
    """The calendar date of a timestamp, under the session zone (UTC)."""
    return F.to_date(_col(c))


def time_bucket(c, unit: str) -> Column:
    """Truncate to ``year``, ``month``, ``day`` or ``hour``; the result is a timestamp."""
    return F.date_trunc(unit, _col(c))


def calendar_parts(c) -> tuple[Column, Column]:
    """(year, month) numbers of a timestamp."""
    return F.year(_col(c)), F.month(_col(c))


def period_label(c) -> Column:
    """Zero-padded ``YYYY-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def format_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(_col(c), TIME_FORMAT)


def duration(start, end, unit: str = "seconds") -> Column:
    """Elapsed time from ``start`` to ``end``.

    ``seconds`` gives whole seconds (bigint), ``minutes`` and ``hours`` fractional values,
    ``whole_minutes`` whole minutes truncated toward zero.
    """
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    if unit == "seconds":
        return seconds
    if unit == "minutes":
        return seconds / 60.0
    if unit == "hours":
        return seconds / 3600.0
    if unit == "whole_minutes":
        return (seconds / 60).cast("bigint")
    raise ValueError(f"unknown unit {unit!r}")


def day_range(c, start: str, end: str) -> Column:
    """``c`` falls on a day in [start, end], both days included, as a half-open time range."""
    return (_col(c) >= F.to_timestamp(F.lit(start))) & (
        _col(c) < F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp")
    )
