"""Reference SQL for the zone movement reports."""

from tripflow.plans.warehouse_sql import MONTHLY_ZONE_REVENUE_SQL

TRAVEL_TIME_MATRIX_SQL = """
WITH t AS (
  SELECT PULocationID, DOLocationID,
         (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds
  FROM fhvhv_trips WHERE epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) >= 1000000
)
SELECT PULocationID, DOLocationID, count(*) AS trips,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.9) AS slow_seconds
FROM t GROUP BY 1, 2
"""

LARGEST_TIP_DESTINATIONS_SQL = """
WITH t AS (
  SELECT coalesce(p.Zone, 'Unknown') AS pickup_zone, coalesce(d.Zone, 'Unknown') AS dropoff_zone, tip_amount
  FROM green_trips g LEFT JOIN taxi_zones p ON g.PULocationID = p.LocationID
  LEFT JOIN taxi_zones d ON g.DOLocationID = d.LocationID WHERE tip_amount IS NOT NULL
)
SELECT pickup_zone, dropoff_zone, tip_amount FROM t
QUALIFY row_number() OVER (PARTITION BY pickup_zone ORDER BY tip_amount DESC, dropoff_zone) = 1
"""

ZONE_REVENUE_GROWTH_SQL = f"""
WITH r AS ({MONTHLY_ZONE_REVENUE_SQL}),
p AS (
  SELECT r.revenue_zone, r.revenue_month, r.service_type, r.revenue_monthly_total_amount AS amount,
         m.revenue_monthly_total_amount AS previous_month_amount,
         y.revenue_monthly_total_amount AS previous_year_amount
  FROM r
  LEFT JOIN r m ON m.revenue_zone IS NOT DISTINCT FROM r.revenue_zone AND m.service_type = r.service_type
    AND m.revenue_month = r.revenue_month - INTERVAL 1 MONTH
  LEFT JOIN r y ON y.revenue_zone IS NOT DISTINCT FROM r.revenue_zone AND y.service_type = r.service_type
    AND y.revenue_month = r.revenue_month - INTERVAL 12 MONTH
)
SELECT revenue_zone, revenue_month, service_type, amount AS revenue_monthly_total_amount, previous_month_amount,
       (amount - previous_month_amount)::DOUBLE / nullif(previous_month_amount, 0)::DOUBLE AS month_growth,
       previous_year_amount,
       (amount - previous_year_amount)::DOUBLE / nullif(previous_year_amount, 0)::DOUBLE AS year_growth
FROM p
"""

AIRPORT_AREA_TRIPS_SQL = """
SELECT hvfhs_license_num, pickup_datetime, PULocationID, DOLocationID, z.latitude, z.longitude, airport_code
FROM fhvhv_trips JOIN zone_points z ON PULocationID = LocationID CROSS JOIN airports a
WHERE abs(z.latitude - a.latitude) <= degrees(5 / 6371.0088)
  AND abs(z.longitude - a.longitude) <= degrees(5 / 6371.0088) / cos(radians(a.latitude))
"""

PEAK_TRIPS_UNDER_WAY_SQL = """
WITH trips AS (
  SELECT hvfhs_license_num AS company, pickup_datetime AS p, dropoff_datetime AS d
  FROM fhvhv_trips WHERE dropoff_datetime > pickup_datetime
), days AS (
  SELECT DISTINCT company, unnest(range(date_trunc('day', p), d, INTERVAL 1 DAY)) AS t FROM trips
), moments AS (
  SELECT company, t FROM days UNION SELECT company, p FROM trips
), changes AS (
  SELECT company, p AS t, 1 AS change FROM trips UNION ALL SELECT company, d, -1 FROM trips
  UNION ALL SELECT company, t, 0 FROM moments
), running AS (
  SELECT company, t, sum(sum(change)) OVER (PARTITION BY company ORDER BY t) AS under_way FROM changes GROUP BY company, t
)
SELECT company AS hvfhs_license_num, t::DATE AS day, max(under_way)::BIGINT AS peak_trips, arg_max(t, (under_way, -epoch_us(t))) AS peak_at
FROM running GROUP BY company, t::DATE HAVING max(under_way) > 0
"""
