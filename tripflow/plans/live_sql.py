"""What the jobs of ``live`` return, as plain SQL over the whole topics."""

# The re-sent filter is a chain from one kept message to the next, hence the recursion.
STREAMED_ZONE_REVENUE_SQL = """
WITH RECURSIVE numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY timestamp, "partition", "offset") AS n
  FROM ride_messages WHERE topic = 'rides' AND value IS NOT NULL
), chain AS (
  SELECT key, value, n, timestamp AS last_kept, true AS kept FROM numbered WHERE n = 1
  UNION ALL
  SELECT m.key, m.value, m.n,
    CASE WHEN m.timestamp > c.last_kept + INTERVAL 10 MINUTE THEN m.timestamp ELSE c.last_kept END,
    m.timestamp > c.last_kept + INTERVAL 10 MINUTE
  FROM chain c JOIN numbered m ON m.key = c.key AND m.value = c.value AND m.n = c.n + 1
), bodies AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS body FROM chain WHERE kept
), rides AS (
  SELECT
    try_strptime(body->>'$.tpep_pickup_datetime', '%Y-%m-%d %H:%M:%S') AS pickup,
    CASE WHEN json_type(body, '$.PULocationID') IN ('UBIGINT', 'BIGINT') THEN (body->>'$.PULocationID')::INT END AS location,
    CASE WHEN json_type(body, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
      THEN (body->>'$.total_amount')::DECIMAL(18,4) END AS amount
  FROM bodies WHERE json_type(body) = 'OBJECT'
)
SELECT date_trunc('hour', pickup)::TIMESTAMPTZ AS hour_start, location AS PULocationID, any_value(Borough) AS borough,
  any_value(Zone) AS zone, count(*) AS rides, sum(amount)::DECIMAL(28,4) AS revenue
FROM rides LEFT JOIN taxi_zones ON LocationID = location
WHERE pickup IS NOT NULL AND location IS NOT NULL AND amount IS NOT NULL
GROUP BY 1, 2
"""

WAITING_CABS_SQL = """
WITH current AS (
  SELECT topic, decode(key) AS key, arg_max(struct_pack(v := value), ("partition", "offset")).v AS value
  FROM ride_messages WHERE topic IN ('rides', 'rides_pickuplocation') GROUP BY ALL
), times AS (
  SELECT key, topic, try_strptime(CASE WHEN json_valid(decode(value)) THEN
    decode(value)::JSON->>(CASE topic WHEN 'rides' THEN '$.tpep_dropoff_datetime' ELSE '$.tpep_pickup_datetime' END)
    END, '%Y-%m-%d %H:%M:%S') AS time
  FROM current WHERE value IS NOT NULL
), board AS (
  SELECT key, max(time) FILTER (topic = 'rides') AS dropoff, max(time) FILTER (topic <> 'rides') AS pickup
  FROM times GROUP BY key
)
SELECT Borough AS borough, count(*) AS locations,
  count(*) FILTER (dropoff IS NOT NULL AND NOT coalesce(pickup >= dropoff, false)) AS waiting_locations,
  min(dropoff) FILTER (NOT coalesce(pickup >= dropoff, false))::TIMESTAMPTZ AS waiting_since
FROM board LEFT JOIN taxi_zones ON LocationID::VARCHAR = key GROUP BY 1
"""
