"""Ride topics landed as a folder of files give what the same messages in one file give."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import normalize
from tripflow.plans import live, rides

START = dt.datetime(2021, 3, 1, 10, tzinfo=dt.timezone.utc)
COLUMNS = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("key", pa.binary()),
    ("value", pa.binary()), ("timestamp", pa.timestamp("us", "UTC")),
])


def messages():
    """Made-up rides, each followed by a pickup at the place where it ended."""
    for n in range(12):
        place, time = 70 + n % 3, START + dt.timedelta(minutes=7 * n)
        pickup, dropoff = (f"{time + dt.timedelta(minutes=m):%Y-%m-%d %H:%M:%S}" for m in (-20, -1))
        ride = {"VendorID": str(1 + n % 2), "passenger_count": 1, "trip_distance": 1.5, "PULocationID": 70 + n % 2,
                "DOLocationID": place, "payment_type": "2", "total_amount": 9.5 + n,
                "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": dropoff}
        cells = [1 + n % 2, pickup, dropoff, 1, 1.5, 2, 9.5 + n]
        bodies = {"rides": json.dumps(ride), "rides_csv": ", ".join(map(str, cells)),
                  "rides_pickuplocation": json.dumps({"PULocationID": place, "tpep_pickup_datetime": dropoff})}
        for topic, body in bodies.items():
            yield {"topic": topic, "partition": 0, "offset": n, "key": str(place).encode(), "value": body.encode(),
                   "timestamp": time}


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """(data folder with the messages in one file, data folder with them in three)."""
    one, several = (tmp_path_factory.mktemp(name) for name in ("one", "several"))
    table = pa.Table.from_pylist(list(messages()), COLUMNS)
    pq.write_table(table, one / "ride_messages.parquet")
    (several / "ride_messages.parquet").mkdir()
    for part in range(3):
        pq.write_table(table.slice(12 * part, 12), several / "ride_messages.parquet" / f"part-{part}.parquet")
    zones = pa.table({"LocationID": pa.array([70, 71, 72], pa.int32()), "Borough": ["Queens", "Queens", "Bronx"],
                      "Zone": ["A", "B", "C"], "service_zone": ["Boro Zone"] * 3})
    for folder in (one, several):
        pq.write_table(zones, folder / "taxi_zones.parquet")
    return str(one), str(several)


@pytest.mark.parametrize("job", [
    rides.run_enrich_rides_with_zones,
    rides.run_live_distinct_vendors,
    live.run_late_ride_window_counts,
    rides.run_ride_count_changelog,
    rides.run_read_stream_state,
    rides.run_rides_pickups_outer_join,
    rides.run_stream_to_table,
    live.run_streamed_zone_revenue,
    rides.run_taxi_supply_gaps,
    live.run_waiting_cabs_by_borough,
], ids=lambda job: job.__name__)
def test_job_reads_every_file_of_the_topics(spark, folders, job):
    one, several = (normalize(job(spark, folder).collect()) for folder in folders)
    assert several and several == one
