"""Reference SQL for the ingestion jobs: what each job's output holds, stated over the
landed tables registered as views under their own names."""

_YELLOW = """VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count,
       trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge"""

INGEST_MONTHLY_TRIPS_SQL = f"""
WITH t AS (
  SELECT *, CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})', 1) AS INTEGER) AS y,
         CAST(regexp_extract(source_file, '_tripdata_(\\d{{4}})-(\\d{{2}})', 2) AS INTEGER) AS m
  FROM yellow_trips WHERE regexp_extract(source_file, '^(.*)_tripdata', 1) = 'yellow'
)
SELECT {_YELLOW}, 'yellow' AS service, y AS year, m AS month
FROM t WHERE y IN (2020, 2021) AND m BETWEEN 1 AND 12
"""

INGEST_NEW_FILES_SQL = """
SELECT * REPLACE (timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
                  timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime)
FROM green_trips
"""

# The database stores no negative zero, so amounts come back with a positive zero.
LOAD_TRIPS_DATABASE_SQL = """
SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime, passenger_count,
       trip_distance + 0.0 AS trip_distance, RatecodeID, store_and_fwd_flag, PULocationID,
       DOLocationID, payment_type, fare_amount + 0.0 AS fare_amount, extra + 0.0 AS extra,
       mta_tax + 0.0 AS mta_tax, tip_amount + 0.0 AS tip_amount, tolls_amount + 0.0 AS tolls_amount,
       improvement_surcharge + 0.0 AS improvement_surcharge, total_amount + 0.0 AS total_amount,
       congestion_surcharge + 0.0 AS congestion_surcharge
FROM yellow_trips
WHERE source_file = 'yellow_tripdata_2021-01.csv.gz' AND passenger_count IS DISTINCT FROM 0
"""

READ_DATABASE_QUERY_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS day, count(*) AS trips
FROM yellow_trips
WHERE source_file = 'yellow_tripdata_2021-01.csv.gz' AND passenger_count IS DISTINCT FROM 0
GROUP BY 1
"""

LAKE_TO_WAREHOUSE_APPEND_SQL = f"""
SELECT * REPLACE (coalesce(passenger_count, 0) AS passenger_count) FROM (
  SELECT {_YELLOW} FROM yellow_trips
  WHERE source_file IN ('yellow_tripdata_2021-02.csv.gz', 'yellow_tripdata_2021-03.csv.gz')
)
"""

LOAD_ZONE_SEED_SQL = """
SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone, service_zone
FROM taxi_zones
"""

REENCODE_GZIP_CSV_SQL = """
SELECT nullif(dispatching_base_num, '') AS dispatching_base_num,
       timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropoff_datetime) AS dropoff_datetime,
       PUlocationID, DOlocationID, nullif(SR_Flag, '') AS SR_Flag,
       nullif(affiliated_base_number, '') AS affiliated_base_number, source_file
FROM fhv_trips
"""

REORGANIZE_LAKE_BY_SERVICE_SQL = """
WITH f AS (
  SELECT source_file FROM yellow_trips UNION ALL SELECT source_file FROM green_trips
  UNION ALL SELECT source_file FROM fhv_trips UNION ALL SELECT source_file FROM fhvhv_trips
)
SELECT regexp_extract(source_file, '^(.*)_tripdata', 1) AS service, source_file, count(*) AS row_count
FROM f GROUP BY 1, 2
"""
