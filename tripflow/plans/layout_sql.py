"""Reference SQL for the table layout jobs, over the landed tables registered as views
under their own names."""

from tripflow.plans.warehouse_sql import STAGED_YELLOW_TRIPS_SQL

_YELLOW = """VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge"""

_DAY = "CAST(timezone('UTC', tpep_pickup_datetime) AS DATE)"

PARTITIONED_TRIP_TABLE_SQL = f"SELECT {_YELLOW}, {_DAY} AS pickup_date FROM yellow_trips"

DISTINCT_VENDORS_IN_RANGE_SQL = f"""
SELECT DISTINCT VendorID FROM yellow_trips
WHERE {_DAY} BETWEEN DATE '2020-06-01' AND DATE '2020-06-30'
"""

VENDOR_TRIP_COUNT_SQL = f"""
SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 1 AND {_DAY} BETWEEN DATE '2020-06-01' AND DATE '2021-12-31'
"""

PARTITION_STATS_SQL = f"""
SELECT 'yellow_tripdata_partitioned' AS table_name, strftime({_DAY}, '%Y%m%d') AS partition_id,
       count(*) AS total_rows
FROM yellow_trips GROUP BY 2 ORDER BY total_rows DESC, partition_id ASC
"""

EXPIRE_OLD_PARTITIONS_SQL = f"""
SELECT {_YELLOW}, {_DAY} AS pickup_date FROM yellow_trips
WHERE {_DAY} >= DATE '2020-12-31'
"""

DELETE_ZONE_THEN_FIND_ORPHANS_SQL = """
SELECT timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime, PULocationID, DOLocationID
FROM yellow_trips
WHERE PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE NOT coalesce(LocationID = 142, false))
"""

_MONTH_INDEX = (
    "(CAST(regexp_extract(source_file, '_tripdata_(\\d{4})-(\\d{2})', 1) AS INTEGER) * 12 + "
    "CAST(regexp_extract(source_file, '_tripdata_(\\d{4})-(\\d{2})', 2) AS INTEGER))"
)
_SOURCE = "FROM yellow_trips WHERE VendorID IS NOT NULL"
_TARGET = STAGED_YELLOW_TRIPS_SQL.replace(_SOURCE, f"{_SOURCE} AND {_MONTH_INDEX} <= {2021 * 12 + 6}")
_UPDATES = STAGED_YELLOW_TRIPS_SQL.replace(_SOURCE, f"{_SOURCE} AND {_MONTH_INDEX} >= {2021 * 12 + 6}")

UPSERT_STAGED_TRIPS_SQL = f"""
WITH t AS ({_TARGET}), u AS ({_UPDATES})
SELECT * FROM u
UNION ALL
SELECT * FROM t WHERE tripid NOT IN (SELECT tripid FROM u)
"""
