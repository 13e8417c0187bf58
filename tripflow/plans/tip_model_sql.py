"""Reference SQL for the tip model's input table and feature statistics, over
``yellow_trips`` registered as a view."""

TIP_FEATURES_SQL = """
SELECT passenger_count, trip_distance, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, CAST(payment_type AS VARCHAR) AS payment_type,
       fare_amount, tolls_amount, tip_amount
FROM yellow_trips WHERE fare_amount <> 0
"""

_LABELLED = f"WITH t AS (SELECT * FROM ({TIP_FEATURES_SQL}) WHERE tip_amount IS NOT NULL)"


def _numeric(c: str) -> str:
    return (
        f"SELECT '{c}' AS input, CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
        f"avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(NULL AS BIGINT) AS category_count, "
        f"count(*) - count({c}) AS null_count FROM t"
    )


def _categorical(c: str) -> str:
    return (
        f"SELECT '{c}', NULL, NULL, NULL, NULL, count(DISTINCT {c}), count(*) - count({c}) FROM t"
    )


TIP_FEATURE_INFO_SQL = (
    _LABELLED
    + "\n"
    + "\nUNION ALL\n".join(
        [_numeric(c) for c in ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")]
        + [_categorical(c) for c in ("PULocationID", "DOLocationID", "payment_type")]
    )
)
