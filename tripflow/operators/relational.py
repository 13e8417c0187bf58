"""Projections, renames, casts and filters."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Shared names for the per-feed pickup and dropoff columns.
PICKUP_DROPOFF_NAMES = {
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
}

MONEY = T.DecimalType(18, 4)


def project(df: DataFrame, keep=None, drop=None) -> DataFrame:
    """Select ``keep`` (in that order) and/or drop ``drop``."""
    if keep:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    return df


def normalize_names(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename columns present in ``mapping`` (default: feed pickup/dropoff to shared names)."""
    mapping = PICKUP_DROPOFF_NAMES if mapping is None else mapping
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def with_constants(df: DataFrame, **values) -> DataFrame:
    """Add literal columns, such as a service tag or defaults for columns a feed lacks."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in values.items()})


def conform(df: DataFrame, schema: T.StructType, strict: bool = False) -> DataFrame:
    """Cast each named column to the schema's type, in the schema's order.

    ``strict`` raises on a bad value (ANSI cast); otherwise a bad value becomes NULL.
    Text such as ``'1.0'`` reaches integer types through a decimal first.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        source = df.schema[field.name].dataType
        target = field.dataType
        if isinstance(source, T.StringType) and isinstance(target, (T.IntegerType, T.LongType)):
            c = c.cast("decimal(38,10)") if strict else c.try_cast("decimal(38,10)")
        c = c.cast(target) if strict else c.try_cast(target)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def where_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Keep rows where ``col op value`` is true; NULL comparisons drop the row."""
    c = F.col(col)
    ops = {
        "=": c == value,
        "!=": c != value,
        ">=": c >= value,
        ">": c > value,
        "<=": c <= value,
        "<": c < value,
    }
    return df.filter(ops[op])


def where_between(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Both ends included, literally: a date upper bound on a timestamp means its midnight."""
    return df.filter(F.col(col).between(lo, hi))


def where_in(df: DataFrame, col: str, values) -> DataFrame:
    return df.filter(F.col(col).isin(list(values)))


def where_null(df: DataFrame, cols, negate: bool = False) -> DataFrame:
    """Rows where every column in ``cols`` is NULL (or, with ``negate``, none is)."""
    cond = None
    for name in cols:
        c = F.col(name).isNotNull() if negate else F.col(name).isNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def drop_empty_trips(df: DataFrame, col: str = "passenger_count") -> DataFrame:
    """Drop trips with zero passengers; a missing count is kept."""
    return df.filter(~F.col(col).eqNullSafe(0))


def fill_missing(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs per column, e.g. ``{'passenger_count': 0}``."""
    return df.fillna(values)


EARTH_RADIUS_KM = 6371.0088


def _box(lat: Column, lon: Column, radius_km: float) -> tuple[Column, Column]:
    """Half the height and width, in degrees, of the box of ``radius_km`` round a point.

    The box spans the radius along the meridian and along the point's parallel, on a sphere of
    the Earth's mean radius.
    """
    height = F.lit(math.degrees(radius_km / EARTH_RADIUS_KM))
    return height, height / F.greatest(F.cos(F.radians(lat)), F.lit(1e-12))


def near_point(df: DataFrame, lat_col: str, lon_col: str, lat: float, lon: float,
               radius_km: float) -> DataFrame:
    """Keep positions inside the latitude/longitude box of ``radius_km`` round a point."""
    height, width = _box(F.lit(lat), F.lit(lon), radius_km)
    return df.filter(
        F.col(lat_col).between(F.lit(lat) - height, F.lit(lat) + height)
        & F.col(lon_col).between(F.lit(lon) - width, F.lit(lon) + width)
    )


def near_points(df: DataFrame, points: DataFrame, radius_km: float, lat: str = "latitude",
                lon: str = "longitude") -> DataFrame:
    """Each position of ``df`` with each of ``points`` whose box of ``radius_km`` it lies in.

    The map is cut into cells as high as a box, up to 180 to a side of the globe. A point
    stands in every cell its box touches and a position in one, so positions meet only the
    points nearby. ``points`` has its own names for all columns but ``lat`` and ``lon``, which
    stay those of ``df``. Boxes end at the 180th meridian.
    """
    size = max(2 * math.degrees(radius_km / EARTH_RADIUS_KM), 1.0)
    height, width = _box(F.col("_lat"), F.col("_lon"), radius_km)

    def cell(value: Column) -> Column:
        return F.floor(value / size).cast("int")

    def cells(middle: Column, reach: Column, end: int) -> Column:
        return F.explode(F.sequence(
            cell(F.greatest(middle - reach, F.lit(-end))), cell(F.least(middle + reach, F.lit(end)))
        ))

    placed = points.withColumnsRenamed({lat: "_lat", lon: "_lon"}).where("_lat is not null and _lon is not null")
    placed = placed.withColumn("_lat_cell", cells(F.col("_lat"), height, 90)).withColumn(
        "_lon_cell", cells(F.col("_lon"), width, 180)
    )
    inside = F.col(lat).between(F.col("_lat") - height, F.col("_lat") + height) & F.col(lon).between(
        F.col("_lon") - width, F.col("_lon") + width
    )
    positions = df.withColumn("_lat_cell", cell(F.col(lat))).withColumn("_lon_cell", cell(F.col(lon)))
    return positions.join(placed, ["_lat_cell", "_lon_cell"]).where(inside).drop("_lat_cell", "_lon_cell", "_lat", "_lon")
