"""Loading the landed tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import configure

TRIP_TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips")
ALL_TABLES = TRIP_TABLES + ("taxi_zones", "ride_messages")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; the session is set to UTC first."""
    configure(spark)
    return spark.read.parquet(table_path(data_dir, name))
