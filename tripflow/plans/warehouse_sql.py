"""Reference SQL for the warehouse models, over the landed tables registered as views
under their own names. Each statement states what the matching model returns; tests run
it in DuckDB and compare. Times are converted to UTC wall-clock values first.
"""

_STAGED_SELECT = """
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(pickup, '%Y-%m-%d %H:%M:%S')) AS tripid,
       CAST(VendorID AS INTEGER) AS vendorid,
       CAST(RatecodeID AS INTEGER) AS ratecodeid,
       CAST(PULocationID AS INTEGER) AS pickup_locationid,
       CAST(DOLocationID AS INTEGER) AS dropoff_locationid,
       pickup AS pickup_datetime,
       dropoff AS dropoff_datetime,
       store_and_fwd_flag,
       CAST(passenger_count AS INTEGER) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,4)) AS trip_distance,
       CAST({trip_type} AS INTEGER) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,4)) AS fare_amount,
       CAST(extra AS DECIMAL(18,4)) AS extra,
       CAST(mta_tax AS DECIMAL(18,4)) AS mta_tax,
       CAST(tip_amount AS DECIMAL(18,4)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,4)) AS tolls_amount,
       CAST({ehail_fee} AS DECIMAL(18,4)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,4)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,4)) AS total_amount,
       CAST(payment_type AS INTEGER) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END
         AS payment_type_description,
       CAST(congestion_surcharge AS DECIMAL(18,4)) AS congestion_surcharge
FROM ranked WHERE rn = 1
"""

_RANKED_GREEN = """
WITH src AS (
  SELECT * REPLACE (timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime,
                    timezone('UTC', lpep_dropoff_datetime) AS lpep_dropoff_datetime)
  FROM green_trips WHERE VendorID IS NOT NULL
), ranked AS (
  SELECT *, lpep_pickup_datetime AS pickup, lpep_dropoff_datetime AS dropoff,
         row_number() OVER (
           PARTITION BY VendorID, lpep_pickup_datetime
           ORDER BY PULocationID NULLS FIRST, DOLocationID NULLS FIRST, fare_amount NULLS FIRST,
                    lpep_dropoff_datetime NULLS FIRST, store_and_fwd_flag NULLS FIRST,
                    RatecodeID NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
                    extra NULLS FIRST, mta_tax NULLS FIRST, tip_amount NULLS FIRST,
                    tolls_amount NULLS FIRST, ehail_fee NULLS FIRST,
                    improvement_surcharge NULLS FIRST, total_amount NULLS FIRST,
                    payment_type NULLS FIRST, trip_type NULLS FIRST,
                    congestion_surcharge NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM src
)"""

STAGED_GREEN_TRIPS_SQL = _RANKED_GREEN + _STAGED_SELECT.format(trip_type="trip_type", ehail_fee="ehail_fee")

_RANKED_YELLOW = """
WITH src AS (
  SELECT * REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
                    timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime)
  FROM yellow_trips WHERE VendorID IS NOT NULL
), ranked AS (
  SELECT *, tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
         row_number() OVER (
           PARTITION BY VendorID, tpep_pickup_datetime
           ORDER BY PULocationID NULLS FIRST, DOLocationID NULLS FIRST, fare_amount NULLS FIRST,
                    tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST,
                    trip_distance NULLS FIRST, RatecodeID NULLS FIRST,
                    store_and_fwd_flag NULLS FIRST, payment_type NULLS FIRST, extra NULLS FIRST,
                    mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
                    improvement_surcharge NULLS FIRST, total_amount NULLS FIRST,
                    congestion_surcharge NULLS FIRST, source_file NULLS FIRST) AS rn
  FROM src
)"""

STAGED_YELLOW_TRIPS_SQL = _RANKED_YELLOW + _STAGED_SELECT.format(trip_type="1", ehail_fee="0")

_KNOWN_ZONES = "(SELECT LocationID FROM taxi_zones WHERE Borough <> 'Unknown')"

_RECONCILED = """
SELECT '{service}' AS service_type, a.source_file, a.raw_rows, a.no_vendor_rows,
       a.raw_rows - a.no_vendor_rows - coalesce(k.staged, 0) AS repeat_rows,
       coalesce(k.staged - k.fact, 0) AS unknown_zone_rows, coalesce(k.fact, 0) AS fact_rows,
       CAST(coalesce(a.amount, 0) AS DECIMAL(28,4)) AS raw_total_amount,
       CAST(coalesce(k.amount, 0) AS DECIMAL(28,4)) AS fact_total_amount
FROM (
  SELECT source_file, count(*) AS raw_rows, count(*) FILTER (VendorID IS NULL) AS no_vendor_rows,
         sum(CAST(total_amount AS DECIMAL(18,4))) AS amount
  FROM {table} GROUP BY 1
) a LEFT JOIN (
  SELECT source_file, count(*) AS staged, count(*) FILTER (known) AS fact,
         sum(CAST(total_amount AS DECIMAL(18,4))) FILTER (known) AS amount
  FROM (SELECT *, PULocationID IN {zones} AND DOLocationID IN {zones} AS known
        FROM ({ranked} SELECT * FROM ranked WHERE rn = 1))
  GROUP BY 1
) k ON a.source_file = k.source_file
"""

RECONCILE_WAREHOUSE_LOAD_SQL = " UNION ALL ".join(
    _RECONCILED.format(service=service, table=table, zones=_KNOWN_ZONES, ranked=ranked)
    for service, table, ranked in (
        ("Green", "green_trips", _RANKED_GREEN), ("Yellow", "yellow_trips", _RANKED_YELLOW)
    )
)

DIM_ZONES_SQL = """
SELECT CAST(LocationID AS INTEGER) AS locationid, Borough AS borough, Zone AS zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
"""

FACT_TRIPS_SQL = f"""
WITH g AS ({STAGED_GREEN_TRIPS_SQL}), y AS ({STAGED_YELLOW_TRIPS_SQL}),
trips AS (SELECT *, 'Green' AS service_type FROM g UNION ALL SELECT *, 'Yellow' AS service_type FROM y),
z AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid,
       pz.borough AS pickup_borough, pz.zone AS pickup_zone, t.dropoff_locationid,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime,
       t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type,
       t.fare_amount, t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee,
       t.improvement_surcharge, t.total_amount, t.payment_type, t.payment_type_description,
       t.congestion_surcharge
FROM trips t
JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_locationid = dz.locationid
"""

MONTHLY_ZONE_REVENUE_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL})
SELECT pickup_zone AS revenue_zone,
       date_trunc('month', pickup_datetime) AS revenue_month,
       service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,4)) AS revenue_monthly_fare,
       CAST(sum(extra) AS DECIMAL(28,4)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,4)) AS revenue_monthly_mta_tax,
       CAST(sum(tip_amount) AS DECIMAL(28,4)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,4)) AS revenue_monthly_tolls_amount,
       CAST(sum(ehail_fee) AS DECIMAL(28,4)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,4)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,4)) AS revenue_monthly_total_amount,
       CAST(sum(congestion_surcharge) AS DECIMAL(28,4)) AS revenue_monthly_congestion_surcharge,
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       CAST(avg(trip_distance) AS DOUBLE) AS avg_monthly_trip_distance
FROM f
GROUP BY 1, 2, 3
"""

REFRESHED_MART_SQL = f"""
SELECT m.*, m.revenue_month IN (
         SELECT date_trunc('month', timezone('UTC', lpep_pickup_datetime)) FROM green_trips
         WHERE source_file LIKE '%_tripdata_2021-12%'
         UNION ALL
         SELECT date_trunc('month', timezone('UTC', tpep_pickup_datetime)) FROM yellow_trips
         WHERE source_file LIKE '%_tripdata_2021-12%'
       ) AS refreshed
FROM ({MONTHLY_ZONE_REVENUE_SQL}) m
"""

STAGED_FHV_TRIPS_SQL = """
SELECT dispatching_base_num, timezone('UTC', pickup_datetime) AS pickup_datetime,
       timezone('UTC', dropoff_datetime) AS dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_locationid,
       CAST(DOlocationID AS INTEGER) AS dropoff_locationid,
       SR_Flag AS sr_flag, affiliated_base_number
FROM fhv_trips
WHERE timezone('UTC', pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
  AND timezone('UTC', pickup_datetime) < TIMESTAMP '2021-01-01 00:00:00'
"""

FACT_FHV_TRIPS_SQL = f"""
WITH s AS ({STAGED_FHV_TRIPS_SQL}),
z AS (SELECT * FROM ({DIM_ZONES_SQL}) WHERE borough <> 'Unknown')
SELECT s.dispatching_base_num, 'FHV' AS service_type, s.pickup_datetime, s.dropoff_datetime,
       s.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       s.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       s.sr_flag, s.affiliated_base_number
FROM s JOIN z pz ON s.pickup_locationid = pz.locationid
       JOIN z dz ON s.dropoff_locationid = dz.locationid
"""

DATA_TESTS_SQL = f"""
WITH g AS ({STAGED_GREEN_TRIPS_SQL}), y AS ({STAGED_YELLOW_TRIPS_SQL}),
m AS ({MONTHLY_ZONE_REVENUE_SQL}),
counts AS (
  SELECT 'stg_green_tripdata' AS model, 'tripid' AS column_name, 'unique' AS test, 'warn' AS severity,
         (SELECT count(*) FROM (SELECT tripid FROM g WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_green_tripdata', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM g WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_green_tripdata', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM g WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_green_tripdata', 'dropoff_locationid', 'relationships', 'error',
         (SELECT count(*) FROM g WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_green_tripdata', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM g WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'unique', 'warn',
         (SELECT count(*) FROM (SELECT tripid FROM y WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1))
  UNION ALL SELECT 'stg_yellow_tripdata', 'tripid', 'not_null', 'warn', (SELECT count(*) FROM y WHERE tripid IS NULL)
  UNION ALL SELECT 'stg_yellow_tripdata', 'pickup_locationid', 'relationships', 'warn',
         (SELECT count(*) FROM y WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_yellow_tripdata', 'dropoff_locationid', 'relationships', 'error',
         (SELECT count(*) FROM y WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL))
  UNION ALL SELECT 'stg_yellow_tripdata', 'payment_type', 'accepted_values', 'warn',
         (SELECT count(DISTINCT payment_type) FROM y WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6))
  UNION ALL SELECT 'dm_monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error',
         (SELECT count(*) FROM m WHERE revenue_monthly_total_amount IS NULL)
)
SELECT model, column_name, test, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'error' THEN 'fail' ELSE 'warn' END AS status
FROM counts
"""

_FRESHNESS = """
SELECT '{source}' AS source, max(t) AS max_loaded_at,
       CAST(epoch(TIMESTAMP '2022-01-01 00:00:00') - epoch(max(t)) AS BIGINT) AS age_seconds
FROM (SELECT timezone('UTC', {col}) AS t FROM {table}) WHERE t <= TIMESTAMP '2022-01-01 00:00:00'
"""

CHECK_FRESHNESS_SQL = f"""
WITH f AS (
  {_FRESHNESS.format(source="green_tripdata", col="lpep_pickup_datetime", table="green_trips")}
  UNION ALL
  {_FRESHNESS.format(source="yellow_tripdata", col="tpep_pickup_datetime", table="yellow_trips")}
)
SELECT source, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 21600 THEN 'error' ELSE 'pass' END AS status
FROM f
"""
