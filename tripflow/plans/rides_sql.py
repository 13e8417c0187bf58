"""Reference SQL for the ride-topic jobs, over ``ride_messages`` and ``taxi_zones``
registered as views. A body counts as a ride when it is valid JSON holding an object."""

_MESSAGES = """
m AS (
  SELECT "partition" AS p, "offset" AS o, decode(key) AS k, key, value,
         timezone('UTC', "timestamp") AS ts,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM ride_messages WHERE topic = '{topic}'
)"""

_RIDES = (
    "WITH "
    + _MESSAGES.format(topic="rides")
    + """,
r AS (
  SELECT *,
         coalesce(json_extract_string(j, '$.VendorID'), json_extract_string(j, '$.VendorId'),
                  json_extract_string(j, '$.vendorId')) AS vendor_id,
         json_extract_string(j, '$.payment_type') AS payment_type,
         TRY_CAST(json_extract_string(j, '$.PULocationID') AS INTEGER) AS PULocationID,
         TRY_CAST(json_extract_string(j, '$.DOLocationID') AS INTEGER) AS DOLocationID,
         TRY_CAST(json_extract_string(j, '$.passenger_count') AS INTEGER) AS passenger_count,
         TRY_CAST(json_extract_string(j, '$.trip_distance') AS DOUBLE) AS trip_distance,
         TRY_CAST(json_extract_string(j, '$.total_amount') AS DOUBLE) AS total_amount,
         try_strptime(json_extract_string(j, '$.tpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pickup_t,
         try_strptime(json_extract_string(j, '$.tpep_dropoff_datetime'), '%Y-%m-%d %H:%M:%S') AS dropoff_t
  FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)"""
)


def _field(i: int) -> str:
    return f"nullif(trim(parts[{i}]), '')"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END"


_CSV_RIDES = (
    "WITH "
    + _MESSAGES.format(topic="rides_csv")
    + f""",
s AS (SELECT *, string_split(decode(value), ', ') AS parts FROM m),
c AS (
  SELECT p, o, key, value, ts,
         {_int(_field(1))} AS vendor_id,
         try_strptime({_field(2)}, '%Y-%m-%d %H:%M:%S') AS pickup_t,
         try_strptime({_field(3)}, '%Y-%m-%d %H:%M:%S') AS dropoff_t,
         {_int(_field(4))} AS passenger_count,
         TRY_CAST({_field(5)} AS DOUBLE) AS trip_distance,
         {_int(_field(6))} AS payment_type,
         TRY_CAST({_field(7)} AS DOUBLE) AS total_amount
  FROM s
)"""
)

VENDOR_RIDE_COUNTS_SQL = _RIDES + """
SELECT vendor_id, count(*) AS count FROM r WHERE vendor_id IS NOT NULL GROUP BY 1
"""

READ_STREAM_STATE_SQL = VENDOR_RIDE_COUNTS_SQL

PAYMENT_TYPE_COUNTS_SQL = _RIDES + """
SELECT payment_type, count(*) AS count FROM r WHERE payment_type IN ('1', '2') GROUP BY 1
"""

RIDE_COUNT_CHANGELOG_SQL = _RIDES + """
SELECT p AS "partition", o AS "offset", k AS key,
       row_number() OVER (PARTITION BY k ORDER BY p, o) AS count
FROM r
"""

TUMBLING_LOCATION_COUNTS_SQL = _RIDES + """
, w AS (SELECT k, make_timestamp(CAST(floor(epoch_us(ts) / 10000000) * 10000000 AS BIGINT)) AS ws FROM r)
SELECT k AS key, ws AS window_start, ws + INTERVAL 10 SECOND AS window_end, count(*) AS count
FROM w GROUP BY 1, 2, 3
"""

_SLIDING = _CSV_RIDES + """
, b AS (
  SELECT vendor_id, make_timestamp(CAST(floor(epoch_us(pickup_t) / 300000000) * 300000000 AS BIGINT)) AS b0
  FROM c WHERE vendor_id IS NOT NULL AND pickup_t IS NOT NULL
), w AS (
  SELECT vendor_id, b0 AS ws FROM b UNION ALL SELECT vendor_id, b0 - INTERVAL 5 MINUTE FROM b
), counts AS (
  SELECT vendor_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS count
  FROM w GROUP BY 1, 2, 3
)"""

SLIDING_VENDOR_COUNTS_SQL = _SLIDING + """
SELECT vendor_id, window_start, window_end, count FROM counts
"""

CSV_RIDES_WINDOWED_TO_TOPIC_SQL = _SLIDING + """
SELECT CAST(vendor_id AS VARCHAR) AS key,
       strftime(window_start, '%Y-%m-%d %H:%M:%S') || ', ' || strftime(window_end, '%Y-%m-%d %H:%M:%S')
         || ', ' || CAST(count AS VARCHAR) AS value
FROM counts
"""

PAYMENT_SESSIONS_SQL = _RIDES + """
, f AS (
  SELECT payment_type, ts, p, o,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 60 SECOND THEN 1 ELSE 0 END AS st
  FROM r WHERE payment_type IS NOT NULL
  WINDOW w AS (PARTITION BY payment_type ORDER BY ts, p, o)
), g AS (
  SELECT *, sum(st) OVER (PARTITION BY payment_type ORDER BY ts, p, o ROWS UNBOUNDED PRECEDING) AS sid FROM f
)
SELECT payment_type, min(ts) AS session_start, max(ts) + INTERVAL 60 SECOND AS session_end, count(*) AS count
FROM g GROUP BY payment_type, sid
"""

BRANCH_BY_PRICE_SQL = _RIDES + """
SELECT p AS "partition", o AS "offset",
       CASE WHEN total_amount >= 40 THEN 'high_amount' ELSE 'low_amount' END AS target_topic,
       key, value
FROM r WHERE json_type(j, '$.total_amount') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
"""

MATCH_DROPOFFS_TO_PICKUPS_SQL = (
    _RIDES
    + ", "
    + _MESSAGES.format(topic="rides_pickuplocation").replace("m AS (", "pm AS (", 1)
    + """,
pk AS (
  SELECT k, ts, TRY_CAST(json_extract_string(j, '$.PULocationID') AS BIGINT) AS pu,
         try_strptime(json_extract_string(j, '$.tpep_pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pick_t
  FROM pm WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
)
SELECT r.vendor_id AS VendorID, pk.pu AS PULocationID, pk.pick_t AS pickupTime, r.dropoff_t AS lastDropoffTime
FROM r JOIN pk ON r.k = pk.k
 AND pk.ts >= r.ts - INTERVAL 20 MINUTE AND pk.ts <= r.ts + INTERVAL 20 MINUTE
WHERE CAST(trunc((epoch(pk.pick_t) - epoch(r.dropoff_t)) / 60.0) AS BIGINT) <= 10
"""
)

RIDES_PICKUPS_OUTER_JOIN_SQL = (
    "WITH "
    + _MESSAGES.format(topic="rides")
    + ", "
    + _MESSAGES.format(topic="rides_pickuplocation").replace("m AS (", "pm AS (", 1)
    + """
SELECT m.p AS ride_partition, m.o AS ride_offset, pm.p AS pickup_partition, pm.o AS pickup_offset, m.k AS key
FROM m LEFT JOIN pm ON m.k = pm.k AND pm.value IS NOT NULL
  AND pm.ts >= m.ts - INTERVAL 20 MINUTE AND pm.ts <= m.ts + INTERVAL 20 MINUTE
WHERE m.value IS NOT NULL
"""
)


TAXI_SUPPLY_GAPS_SQL = (
    "WITH "
    + _MESSAGES.format(topic="rides")
    + ", "
    + _MESSAGES.format(topic="rides_pickuplocation").replace("m AS (", "pm AS (", 1)
    + """,
pairs AS (
  SELECT coalesce(a.k, b.k) AS location, date_trunc('hour', coalesce(a.ts, b.ts)) AS hour_start,
         a.ts IS NOT NULL AS ride, b.ts IS NOT NULL AS pickup
  FROM (SELECT * FROM m WHERE value IS NOT NULL) a
  FULL JOIN (SELECT * FROM pm WHERE value IS NOT NULL) b
    ON a.k = b.k AND b.ts >= a.ts - INTERVAL 20 MINUTE AND b.ts <= a.ts + INTERVAL 20 MINUTE
)
SELECT location, hour_start, count(*) FILTER (ride AND pickup) AS matched_pairs,
       count(*) FILTER (ride AND NOT pickup) AS idle_dropoffs,
       count(*) FILTER (NOT ride AND pickup) AS unmet_pickups
FROM pairs GROUP BY 1, 2
"""
)

HOURLY_RIDES_BY_CLOCK_SQL = _RIDES + """
, t AS (
  SELECT date_trunc('hour', dropoff_t) AS h, 1 AS event, 0 AS message FROM r WHERE dropoff_t IS NOT NULL
  UNION ALL SELECT date_trunc('hour', ts), 0, 1 FROM r
)
SELECT h AS hour_start, CAST(sum(event) AS BIGINT) AS event_rides, CAST(sum(message) AS BIGINT) AS message_rides
FROM t GROUP BY 1
"""


def _one_time(name: str) -> str:
    return (
        f"json_type(j, '$.{name}') = 'ARRAY' AND json_array_length(j, '$.{name}') = 1 "
        f"AND json_type(j, '$.{name}[0]') = 'VARCHAR' "
        f"AND try_strptime(json_extract_string(j, '$.{name}[0]'), '%Y-%m-%d %H:%M:%S') IS NOT NULL"
    )


DECODE_JSON_RIDES_SQL = (
    "WITH "
    + _MESSAGES.format(topic="rides_json")
    + f""",
o AS (SELECT * FROM m WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')
SELECT p AS "partition", o AS "offset",
       TRY_CAST(json_extract_string(j, '$.vendor_id') AS INTEGER) AS vendor_id,
       strptime(json_extract_string(j, '$.tpep_pickup_datetime[0]'), '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
       strptime(json_extract_string(j, '$.tpep_dropoff_datetime[0]'), '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
       TRY_CAST(json_extract_string(j, '$.passenger_count') AS INTEGER) AS passenger_count,
       TRY_CAST(json_extract_string(j, '$.trip_distance') AS DECIMAL(18,4)) AS trip_distance,
       TRY_CAST(json_extract_string(j, '$.pu_location_id') AS INTEGER) AS pu_location_id,
       TRY_CAST(json_extract_string(j, '$.do_location_id') AS INTEGER) AS do_location_id,
       TRY_CAST(json_extract_string(j, '$.payment_type') AS INTEGER) AS payment_type,
       TRY_CAST(json_extract_string(j, '$.fare_amount') AS DECIMAL(18,4)) AS fare_amount,
       TRY_CAST(json_extract_string(j, '$.tip_amount') AS DECIMAL(18,4)) AS tip_amount,
       TRY_CAST(json_extract_string(j, '$.total_amount') AS DECIMAL(18,4)) AS total_amount
FROM o
WHERE {_one_time('tpep_pickup_datetime')} AND {_one_time('tpep_dropoff_datetime')}
"""
)

AVRO_RIDE_ROUNDTRIP_SQL = _CSV_RIDES + """
SELECT vendor_id, passenger_count, CAST(trip_distance AS FLOAT) AS trip_distance, payment_type,
       CAST(total_amount AS FLOAT) AS total_amount
FROM c
WHERE vendor_id IS NOT NULL AND passenger_count IS NOT NULL AND trip_distance IS NOT NULL
  AND payment_type IS NOT NULL AND total_amount IS NOT NULL
"""

CONVERT_RIDE_VERSIONS_SQL = _RIDES + """
SELECT CAST(vendor_id AS INTEGER) AS vendorId, passenger_count, trip_distance,
       CAST(NULL AS BIGINT) AS pu_location_id
FROM r
WHERE regexp_full_match(vendor_id, '[+-]?[0-9]+') AND TRY_CAST(vendor_id AS INTEGER) IS NOT NULL
"""

STREAM_TO_TABLE_SQL = _RIDES + """
SELECT p AS "partition", o AS "offset", ts AS "timestamp", vendor_id, pickup_t AS tpep_pickup_datetime,
       dropoff_t AS tpep_dropoff_datetime, PULocationID, DOLocationID, payment_type, total_amount
FROM r
"""

LIVE_DISTINCT_VENDORS_SQL = _CSV_RIDES + """
SELECT count(DISTINCT vendor_id) AS vendors, count(*) AS rides FROM c WHERE value IS NOT NULL
"""

_LATEST = """
{name} AS (
  SELECT decode(key) AS key, "offset", timezone('UTC', "timestamp") AS "timestamp",
         CASE WHEN value IS NOT NULL THEN decode(value) END AS value,
         row_number() OVER (PARTITION BY decode(key) ORDER BY "partition" DESC, "offset" DESC) AS rn
  FROM ride_messages WHERE topic = '{topic}'
)"""

LATEST_PICKUP_PER_LOCATION_SQL = (
    "WITH "
    + _LATEST.format(name="l", topic="rides_pickuplocation")
    + """
SELECT key, "offset", "timestamp", value FROM l WHERE rn = 1 AND value IS NOT NULL
"""
)

JOIN_LATEST_TABLES_SQL = (
    "WITH "
    + _LATEST.format(name="lr", topic="rides")
    + ", "
    + _LATEST.format(name="lp", topic="rides_pickuplocation")
    + """
SELECT lr.key, lr."offset" AS ride_offset, lr.value AS ride_value, lp."offset" AS pickup_offset,
       lp.value AS pickup_value
FROM lr JOIN lp ON lr.key = lp.key
WHERE lr.rn = 1 AND lp.rn = 1 AND lr.value IS NOT NULL AND lp.value IS NOT NULL
"""
)

ENRICH_RIDES_WITH_ZONES_SQL = _RIDES + """
SELECT r.p AS "partition", r.o AS "offset", r.PULocationID, z.Borough AS pickup_borough,
       z.Zone AS pickup_zone, r.total_amount
FROM r LEFT JOIN taxi_zones z ON r.PULocationID = z.LocationID
"""
