"""Jobs on tables without rows, and monthly files that arrive in several inputs."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import sf_dir
from tripflow.sources.lake import reorganize_by_service

TABLES = ("yellow_trips", "green_trips", "fhv_trips", "fhvhv_trips", "taxi_zones", "ride_messages")


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("no_rows"))
    for name in TABLES:
        spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_regrouping_keeps_rows_of_a_file_spread_over_inputs(spark, tmp_path):
    trips = spark.read.parquet(f"{sf_dir('0.001')}/yellow_trips.parquet")
    sources = [f"{tmp_path}/{half}.parquet" for half in (0, 1)]
    for half, path in enumerate(sources):
        trips.where(F.pmod(F.hash("total_amount"), F.lit(2)) == half).write.parquet(path)
    expected = {(r.source_file, r["count"]) for r in trips.groupBy("source_file").count().collect()}
    for _ in range(2):  # a rerun changes nothing
        written = reorganize_by_service(spark, sources, f"{tmp_path}/out").collect()
        assert {(r.source_file, r.row_count) for r in written} == expected
        assert {r.service for r in written} == {"yellow"}
