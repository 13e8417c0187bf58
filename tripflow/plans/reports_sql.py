"""Reference SQL for the batch reports, over the landed tables registered as views under
their own names. Times are converted to UTC wall-clock values before any date logic.
"""

from tripflow.plans.warehouse_sql import FACT_TRIPS_SQL

MONTHLY_LOCATION_REVENUE_SQL = """
WITH t AS (
  SELECT PULocationID, timezone('UTC', lpep_pickup_datetime) AS pickup_datetime, 'green' AS service_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, passenger_count, trip_distance FROM green_trips
  UNION ALL
  SELECT PULocationID, timezone('UTC', tpep_pickup_datetime), 'yellow',
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, passenger_count, trip_distance FROM yellow_trips
)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
       sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
       sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
       sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM t GROUP BY 1, 2, 3
"""

HOURLY_ZONE_REVENUE_SQL = """
SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips
WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

COMPARE_SERVICES_HOURLY_SQL = """
WITH g AS (
  SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount) AS amount, count(*) AS number_records
  FROM green_trips WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1, 2
), y AS (
  SELECT date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, PULocationID AS zone,
         sum(total_amount) AS amount, count(*) AS number_records
  FROM yellow_trips WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
  GROUP BY 1, 2
), j AS (
  SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
         g.amount AS green_amount, g.number_records AS green_number_records,
         y.amount AS yellow_amount, y.number_records AS yellow_number_records
  FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone
)
SELECT j.*, z.Borough AS borough, z.Zone AS zone_name, z.service_zone
FROM j JOIN taxi_zones z ON j.zone = z.LocationID
"""

KEYED_HOURLY_TOTALS_SQL = """
SELECT date_trunc('hour', timezone('UTC', lpep_pickup_datetime)) AS hour, PULocationID AS zone,
       sum(total_amount) AS revenue, count(*) AS count
FROM green_trips
WHERE timezone('UTC', lpep_pickup_datetime) >= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2
"""

TRIPS_ON_DAY_SQL = """
SELECT DATE '2021-02-15' AS day, count(*) AS started,
       count(*) FILTER (WHERE timezone('UTC', dropoff_datetime) >= TIMESTAMP '2021-02-15'
                          AND timezone('UTC', dropoff_datetime) < TIMESTAMP '2021-02-16') AS started_and_ended
FROM fhvhv_trips
WHERE timezone('UTC', pickup_datetime) >= TIMESTAMP '2021-02-15'
  AND timezone('UTC', pickup_datetime) < TIMESTAMP '2021-02-16'
"""

LONGEST_TRIPS_BY_DAY_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
         max(epoch(dropoff_datetime)::BIGINT - epoch(pickup_datetime)::BIGINT) AS max_duration_seconds
  FROM fhvhv_trips GROUP BY 1
)
SELECT pickup_date, max_duration_seconds, max_duration_seconds / 3600.0 AS max_duration_hours
FROM d ORDER BY max_duration_seconds DESC, pickup_date ASC LIMIT 5
"""

BUSIEST_BASES_SQL = """
SELECT dispatching_base_num, count(*) AS trips FROM fhvhv_trips
GROUP BY 1 ORDER BY trips DESC, dispatching_base_num ASC LIMIT 5
"""

POPULAR_ROUTES_SQL = """
SELECT pz.Zone || ' / ' || dz.Zone AS route, count(*) AS trips
FROM fhvhv_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1 ORDER BY trips DESC, route ASC NULLS FIRST LIMIT 5
"""

PICKUP_ZONE_RANKING_SQL = """
WITH c AS (
  SELECT z.Zone AS Zone, count(*) AS total_rides
  FROM fhvhv_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.LocationID
  GROUP BY 1
)
SELECT Zone, total_rides, CAST(rank() OVER (ORDER BY total_rides DESC) AS INTEGER) AS ride_rank FROM c
"""

DAILY_DROPOFF_STATS_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS day, DOLocationID, count(*) AS count,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_trips GROUP BY 1, 2
"""

PEAK_DAY_SQL = """
SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS day, CAST(max(tip_amount) AS DOUBLE) AS max_value
FROM yellow_trips
WHERE timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2021-01-01'
  AND timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2021-02-01'
GROUP BY 1 HAVING max(tip_amount) IS NOT NULL
ORDER BY max_value DESC, day ASC LIMIT 1
"""

TOP_DESTINATION_SQL = """
SELECT coalesce(dz.Zone, 'Unknown') AS dropoff_zone, count(*) AS trips
FROM yellow_trips t
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
WHERE t.PULocationID IN (SELECT LocationID FROM taxi_zones WHERE Zone = 'Café Quarter')
  AND timezone('UTC', t.tpep_pickup_datetime) >= TIMESTAMP '2021-01-14'
  AND timezone('UTC', t.tpep_pickup_datetime) < TIMESTAMP '2021-01-15'
GROUP BY 1 ORDER BY trips DESC, dropoff_zone ASC LIMIT 1
"""

PRICIEST_ROUTES_SQL = """
SELECT coalesce(pz.Zone, 'Unknown') || ' / ' || coalesce(dz.Zone, 'Unknown') AS route,
       avg(total_amount) AS avg_total_amount, count(*) AS trips
FROM yellow_trips t
LEFT JOIN taxi_zones pz ON t.PULocationID = pz.LocationID
LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.LocationID
GROUP BY 1 ORDER BY avg_total_amount DESC, route ASC LIMIT 5
"""

PASSENGER_MIX_SQL = """
SELECT s.passenger_count, CAST(count(t.passenger_count) AS BIGINT) AS trips
FROM (SELECT CAST(unnest([2, 3]) AS INTEGER) AS passenger_count) s
LEFT JOIN green_trips t ON t.passenger_count = s.passenger_count
  AND timezone('UTC', t.lpep_pickup_datetime) >= TIMESTAMP '2021-01-01'
  AND timezone('UTC', t.lpep_pickup_datetime) < TIMESTAMP '2021-01-02'
GROUP BY 1
"""

BASE_CODES_SQL = """
WITH t AS (SELECT *, TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) AS n FROM fhvhv_trips)
SELECT CASE WHEN n IS NULL THEN NULL
            ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                 || lpad(lower(to_hex(n)), CAST(greatest(3, length(to_hex(n))) AS INTEGER), '0') END AS base_id,
       CAST(timezone('UTC', pickup_datetime) AS DATE) AS pickup_date,
       CAST(timezone('UTC', dropoff_datetime) AS DATE) AS dropoff_date,
       PULocationID, DOLocationID
FROM t
"""

PREDICTED_DURATION_BATCHES_SQL = """
SELECT VendorID, timezone('UTC', lpep_pickup_datetime) AS lpep_pickup_datetime, PULocationID,
       DOLocationID, trip_distance, trip_distance * 5.0 AS predicted_duration
FROM green_trips
"""

MISSING_VALUE_PROFILE_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_null,
       count(*) FILTER (WHERE passenger_count = 0) AS passenger_zero,
       count(passenger_count) AS passenger_present,
       count(*) - count(*) FILTER (WHERE passenger_count = 0) AS rows_after_drop,
       count(*) FILTER (WHERE passenger_count = 0) + count(*) FILTER (WHERE passenger_count IS NULL) AS filled_zero
FROM yellow_trips GROUP BY 1
"""

MONTHLY_LOAD_AUDIT_SQL = """
SELECT nullif(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), '') AS period, count(*) AS rows
FROM fhv_trips GROUP BY ROLLUP (1)
"""

DISTINCT_BASES_COUNT_SQL = """
SELECT count(DISTINCT dispatching_base_num) AS bases FROM fhv_trips
WHERE timezone('UTC', pickup_datetime) >= TIMESTAMP '2020-01-01'
  AND timezone('UTC', pickup_datetime) < TIMESTAMP '2021-01-01'
"""

FHV_MISSING_LOCATIONS_SQL = """
SELECT count(*) FILTER (WHERE PUlocationID IS NULL AND DOlocationID IS NULL) AS both_missing,
       count(*) FILTER (WHERE PUlocationID IS NULL) AS pickup_missing,
       count(*) FILTER (WHERE DOlocationID IS NULL) AS dropoff_missing,
       count(*) AS total
FROM fhv_trips
"""

SERVICE_SHARE_SQL_TEMPLATE = """
WITH f AS {fact}, c AS (
  SELECT service_type, count(*) AS trips FROM f
  WHERE pickup_datetime >= TIMESTAMP '2020-01-01' AND pickup_datetime < TIMESTAMP '2022-01-01'
  GROUP BY 1
)
SELECT service_type, trips, CAST(sum(trips) OVER () AS BIGINT) AS total_trips,
       trips / sum(trips) OVER () AS share FROM c
"""

DAILY_TRIPS_BY_SERVICE_SQL_TEMPLATE = """
WITH f AS {fact}
SELECT CAST(pickup_datetime AS DATE) AS day, service_type, count(*) AS trips FROM f
WHERE pickup_datetime >= TIMESTAMP '2020-01-01' AND pickup_datetime < TIMESTAMP '2022-01-01'
GROUP BY 1, 2
"""

MONTHLY_TRIPS_BY_YEAR_SQL_TEMPLATE = """
WITH f AS {fact}
SELECT CAST(month(pickup_datetime) AS INTEGER) AS month,
       CAST(nullif(count(*) FILTER (WHERE year(pickup_datetime) = 2020), 0) AS BIGINT) AS trips_2020,
       CAST(nullif(count(*) FILTER (WHERE year(pickup_datetime) = 2021), 0) AS BIGINT) AS trips_2021
FROM f WHERE year(pickup_datetime) IN (2020, 2021)
GROUP BY 1
"""


def _with_fact(template: str) -> str:
    return template.format(fact=f"({FACT_TRIPS_SQL})")


SERVICE_SHARE_SQL = _with_fact(SERVICE_SHARE_SQL_TEMPLATE)
DAILY_TRIPS_BY_SERVICE_SQL = _with_fact(DAILY_TRIPS_BY_SERVICE_SQL_TEMPLATE)
MONTHLY_TRIPS_BY_YEAR_SQL = _with_fact(MONTHLY_TRIPS_BY_YEAR_SQL_TEMPLATE)

LICENSEE_MONTHLY_SHARE_SQL = """
WITH c AS (
  SELECT date_trunc('month', timezone('UTC', pickup_datetime)) AS pickup_month, hvfhs_license_num,
         count(*) AS trips
  FROM fhvhv_trips GROUP BY 1, 2
)
SELECT pickup_month, hvfhs_license_num, trips, trips / sum(trips) OVER (PARTITION BY pickup_month) AS share
FROM c
"""

YELLOW_TIMING_FAULTS_SQL = """
WITH t AS (
  SELECT source_file, timezone('UTC', tpep_pickup_datetime) AS pu,
         epoch(tpep_dropoff_datetime)::BIGINT - epoch(tpep_pickup_datetime)::BIGINT AS secs
  FROM yellow_trips
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE secs <= 0) AS non_positive_duration,
       count(*) FILTER (WHERE secs > 86400) AS over_max_duration,
       count(*) FILTER (WHERE strftime(pu, '%Y-%m') <> nullif(regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), ''))
         AS pickup_outside_file_month
FROM t GROUP BY 1
"""

DRIVER_PAY_RATIO_SQL = """
SELECT hvfhs_license_num, date_trunc('month', timezone('UTC', pickup_datetime)) AS pickup_month,
       sum(driver_pay) / nullif(sum(base_passenger_fare), 0) AS pay_to_fare, avg(tips) AS avg_tip,
       count(*) AS trips
FROM fhvhv_trips GROUP BY 1, 2
"""

AIRPORT_ZONE_TRIPS_SQL = """
WITH t AS (
  SELECT PULocationID, timezone('UTC', lpep_pickup_datetime) AS pickup_datetime, 'green' AS service_type,
         total_amount, trip_distance FROM green_trips
  UNION ALL
  SELECT PULocationID, timezone('UTC', tpep_pickup_datetime), 'yellow', total_amount, trip_distance
  FROM yellow_trips
)
SELECT date_trunc('month', pickup_datetime) AS pickup_month, service_type, count(*) AS trips,
       avg(total_amount) AS avg_total_amount, avg(trip_distance) AS avg_trip_distance
FROM t WHERE PULocationID IN (SELECT LocationID FROM taxi_zones WHERE service_zone = 'Airports')
GROUP BY 1, 2
"""

WEEKLY_DEMAND_PROFILE_SQL = _with_fact("""
WITH f AS {fact}
SELECT pickup_borough, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
FROM f GROUP BY 1, 2, 3
""")
