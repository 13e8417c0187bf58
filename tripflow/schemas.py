"""Declared schemas of the raw feeds and of ride messages.

Every field is nullable, as monthly files deliver gaps in any column.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "binary": T.BinaryType(),
}


def struct(ddl: str) -> T.StructType:
    """Build a ``StructType`` from ``name type, ...`` text (all fields nullable)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


YELLOW = struct(
    "VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
    "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

GREEN = struct(
    "VendorID int, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp, "
    "store_and_fwd_flag string, RatecodeID int, PULocationID int, DOLocationID int, "
    "passenger_count int, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type int, trip_type int, congestion_surcharge double"
)

FHV = struct(
    "dispatching_base_num string, pickup_datetime timestamp, dropoff_datetime timestamp, "
    "PUlocationID int, DOlocationID int, SR_Flag string, affiliated_base_number string"
)

FHVHV = struct(
    "hvfhs_license_num string, dispatching_base_num string, originating_base_num string, "
    "request_datetime timestamp, on_scene_datetime timestamp, pickup_datetime timestamp, "
    "dropoff_datetime timestamp, PULocationID int, DOLocationID int, trip_miles double, "
    "trip_time int, base_passenger_fare double, tolls double, bcf double, sales_tax double, "
    "congestion_surcharge double, airport_fee double, tips double, driver_pay double, "
    "shared_request_flag string, shared_match_flag string, access_a_ride_flag string, "
    "wav_request_flag string, wav_match_flag string"
)

ZONES = struct("LocationID int, Borough string, Zone string, service_zone string")

# The feeds by service name, as it appears before "_tripdata" in monthly file names.
FEEDS = {"yellow": YELLOW, "green": GREEN, "fhv": FHV, "fhvhv": FHVHV}

# A broker message as stored or delivered: topic, partition, offset, key, value, time.
ENVELOPE = struct(
    "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"
)


def with_source_file(schema: T.StructType) -> T.StructType:
    """The feed schema plus the ``source_file`` label carried by landed tables."""
    return T.StructType(schema.fields + [T.StructField("source_file", T.StringType(), True)])
