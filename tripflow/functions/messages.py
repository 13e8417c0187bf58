"""Message formats: JSON rides (three vendor spellings), snake-case JSON rides,
delimited rides, and encoders back to JSON or delimited text.

JSON bodies are parsed once into a VARIANT, so every field is read from one parse and
the JSON type of a field (number or text) can be checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.time import TIME_FORMAT, parse_timestamp

VENDOR_SPELLINGS = ("VendorID", "VendorId", "vendorId")
NUMBER_TYPES = r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text(c="value") -> Column:
    """Message bytes as UTF-8 text."""
    return _col(c).cast("string")


def json_variant(c="value") -> Column:
    """The parsed body, or NULL when it is not valid JSON."""
    return F.try_parse_json(text(c))


def is_object(v: Column) -> Column:
    """The parsed body is a JSON object (false, not NULL, otherwise)."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str, type_name: str = "string") -> Column:
    """A field read as ``type_name``; missing or not convertible gives NULL."""
    return F.try_variant_get(v, f"$.{name}", type_name)


def is_number(v: Column, name: str) -> Column:
    """The field holds a JSON number."""
    kind = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))
    return F.coalesce(kind.rlike(NUMBER_TYPES), F.lit(False))


def vendor_text(v: Column) -> Column:
    """The vendor as text, from whichever of its spellings the ride holds."""
    return F.coalesce(*[field(v, s) for s in VENDOR_SPELLINGS])


def parse_ride(df: DataFrame, value: str = "value") -> DataFrame:
    """JSON rides with yellow-trip fields; vendor and payment type stay text.

    Adds ``is_ride`` (the body is a JSON object) and the typed fields.
    """
    v = json_variant(value)
    parsed = df.withColumn("_v", v)
    vv = F.col("_v")
    return parsed.withColumns(
        {
            "is_ride": is_object(vv),
            "vendor_id": vendor_text(vv),
            "tpep_pickup_datetime": parse_timestamp(field(vv, "tpep_pickup_datetime")),
            "tpep_dropoff_datetime": parse_timestamp(field(vv, "tpep_dropoff_datetime")),
            "passenger_count": field(vv, "passenger_count", "int"),
            "trip_distance": field(vv, "trip_distance", "double"),
            "PULocationID": field(vv, "PULocationID", "int"),
            "DOLocationID": field(vv, "DOLocationID", "int"),
            "payment_type": field(vv, "payment_type"),
            "total_amount": field(vv, "total_amount", "double"),
            "total_is_number": is_number(vv, "total_amount"),
        }
    ).drop("_v")


def parse_pickup(df: DataFrame, value: str = "value") -> DataFrame:
    """Pickup events ``{PULocationID, tpep_pickup_datetime}``; adds ``is_pickup``."""
    parsed = df.withColumn("_v", json_variant(value))
    vv = F.col("_v")
    return parsed.withColumns(
        {
            "is_pickup": is_object(vv),
            "PULocationID": field(vv, "PULocationID", "bigint"),
            "tpep_pickup_datetime": parse_timestamp(field(vv, "tpep_pickup_datetime")),
        }
    ).drop("_v")


def _one_time_list(vv: Column, name: str) -> tuple[Column, Column]:
    """(fits, value) for a field holding a one-element list of time text."""
    kind = F.schema_of_variant(F.try_variant_get(vv, f"$.{name}", "variant"))
    first = F.try_variant_get(vv, f"$.{name}[0]", "string")
    second = F.try_variant_get(vv, f"$.{name}[1]", "variant")
    ts = parse_timestamp(first)
    fits = F.coalesce(
        (kind == "ARRAY<STRING>") & second.isNull() & ts.isNotNull(), F.lit(False)
    )
    return fits, ts


SNAKE_RIDE_COLUMNS = [
    "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "pu_location_id", "do_location_id", "payment_type", "fare_amount",
    "tip_amount", "total_amount",
]


def parse_snake_ride(df: DataFrame, value: str = "value") -> DataFrame:
    """Snake-case JSON rides with times as one-element lists and amounts as text.

    Adds ``fits``: the body is a JSON object whose two times are one-element lists of
    ``yyyy-MM-dd HH:mm:ss`` text. Integers and ``decimal(18,4)`` amounts that are
    missing or unparseable are NULL.
    """
    parsed = df.withColumn("_v", json_variant(value))
    vv = F.col("_v")
    pu_fits, pu = _one_time_list(vv, "tpep_pickup_datetime")
    do_fits, do = _one_time_list(vv, "tpep_dropoff_datetime")
    money = T.DecimalType(18, 4).simpleString()
    return parsed.withColumns(
        {
            "fits": is_object(vv) & pu_fits & do_fits,
            "vendor_id": field(vv, "vendor_id", "int"),
            "tpep_pickup_datetime": pu,
            "tpep_dropoff_datetime": do,
            "passenger_count": field(vv, "passenger_count", "int"),
            "trip_distance": field(vv, "trip_distance", money),
            "pu_location_id": field(vv, "pu_location_id", "int"),
            "do_location_id": field(vv, "do_location_id", "int"),
            "payment_type": field(vv, "payment_type", "int"),
            "fare_amount": field(vv, "fare_amount", money),
            "tip_amount": field(vv, "tip_amount", money),
            "total_amount": field(vv, "total_amount", money),
        }
    ).drop("_v")


DELIMITED_RIDE = [
    ("vendor_id", "int"),
    ("tpep_pickup_datetime", "timestamp"),
    ("tpep_dropoff_datetime", "timestamp"),
    ("passenger_count", "int"),
    ("trip_distance", "double"),
    ("payment_type", "int"),
    ("total_amount", "double"),
]


def decode_delimited(df: DataFrame, fields=DELIMITED_RIDE, sep: str = ", ",
                     value: str = "value") -> DataFrame:
    """Split text on ``sep`` and cast each field by position; missing, empty or
    unparseable fields are NULL (a short line leaves trailing NULLs)."""
    parts = F.split(text(value), sep, -1)
    cols = {}
    for i, (name, type_name) in enumerate(fields):
        raw = F.nullif(F.trim(F.get(parts, i)), F.lit(""))
        if type_name == "timestamp":
            cols[name] = parse_timestamp(raw, TIME_FORMAT)
        elif type_name in ("int", "bigint"):
            cols[name] = F.when(raw.rlike(r"^[+-]?[0-9]+$"), raw.try_cast(type_name))
        else:
            cols[name] = raw.try_cast(type_name)
    return df.withColumns(cols)


def encode_delimited(df: DataFrame, value_cols: list[str], key_col: str | None = None,
                     sep: str = ", ") -> DataFrame:
    """``value`` text of the columns joined by ``sep`` (a NULL keeps its empty place),
    and a string ``key``."""
    value = F.to_csv(F.struct(*value_cols), {"sep": sep, "timestampFormat": TIME_FORMAT})
    cols = [value.alias("value")]
    if key_col is not None:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def encode_json(df: DataFrame, cols: list[str], key: str | Column | None = None,
                json_key: bool = False, carry: Sequence[str] = ()) -> DataFrame:
    """JSON ``value`` of the columns (NULL written as null, times as ``yyyy-MM-dd
    HH:mm:ss``) with a plain or JSON ``key``. ``carry`` names columns that stay beside them."""
    options = {"ignoreNullFields": "false", "timestampFormat": TIME_FORMAT}
    value = F.to_json(F.struct(*cols), options)
    out = [value.alias("value")]
    if key is not None:
        k = _col(key)
        if json_key:
            name = key if isinstance(key, str) else "key"
            k = F.to_json(F.struct(k.alias(name)))
        out.insert(0, k.cast("string").alias("key"))
    return df.select(*out, *carry)


def convert_version(df: DataFrame, target: T.StructType, renames: dict[str, str] | None = None,
                    defaults: dict | None = None, checks: dict[str, Column] | None = None,
                    fit_col: str = "fits", carry: tuple[str, ...] = ()) -> DataFrame:
    """Move records to the ``target`` schema version.

    Fields are renamed by ``renames`` (old to new), cast to the target types, and fields
    the old version lacks take ``defaults`` (NULL otherwise). A record fits when every
    ``checks`` condition (keyed by target field, over the old record) holds and no
    non-NULL value was lost in a cast; ``fit_col`` marks it, so callers can set the rest
    aside. ``carry`` names columns of the original record that stay beside the converted one.
    """
    renames = renames or {}
    defaults = defaults or {}
    by_target = {new: old for old, new in renames.items()}
    cols, fit = [], F.lit(True)
    for field_ in target.fields:
        source = by_target.get(field_.name, field_.name)
        if source in df.columns:
            value = F.col(source).try_cast(field_.dataType)
            fit = fit & (F.col(source).isNull() | value.isNotNull())
        else:
            value = F.lit(defaults.get(field_.name)).cast(field_.dataType)
        cols.append(value.alias(field_.name))
    for cond in (checks or {}).values():
        fit = fit & F.coalesce(cond, F.lit(False))
    return df.select(*carry, *cols, fit.alias(fit_col))
