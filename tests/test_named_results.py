"""Results that a rerun replaces, reports kept beside tables, and types inferred from text."""

import os

import pytest

from tests.helpers import odd_dir
from tripflow.operators.relational import near_point, near_points
from tripflow.plans import revenue_report, rides, warehouse
from tripflow.sources.tables import load
from tripflow.sources.versions import current, publish


def test_a_name_stands_for_the_last_whole_result(spark):
    with pytest.raises(LookupError):
        current(spark, "never_published")
    first = publish(spark, "numbers", spark.range(3).write.parquet)
    assert current(spark, "numbers") == first

    def fail(path):
        spark.range(9).write.parquet(path)
        raise OSError("made up: the job dies before its result is whole")

    with pytest.raises(OSError):
        publish(spark, "numbers", fail)
    assert current(spark, "numbers") == first
    publish(spark, "numbers", spark.range(5).write.parquet)
    assert spark.read.parquet(current(spark, "numbers")).count() == 5
    assert spark.read.parquet(first).count() == 3


def test_revenue_command_replaces_earlier_output(spark, tmp_path, monkeypatch):
    green, yellow = (os.path.join(odd_dir(), f"{name}_trips.parquet") for name in ("green", "yellow"))
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    args = ["--input_green", green, "--input_yellow", yellow, "--output", str(tmp_path / "report")]
    for _ in range(2):
        revenue_report.main(args)
        assert len(list((tmp_path / "report").glob("*.parquet"))) == 1
    with pytest.raises(Exception, match="(?i)exists"):
        revenue_report.main([*args, "--mode", "errorifexists"])


def test_warehouse_build_keeps_its_test_report(spark):
    warehouse.run_build_warehouse(spark, odd_dir())
    name = next(d.name for d in spark.catalog.listDatabases() if d.name.startswith("tripflow_wh_"))
    report = spark.table(f"{name}.data_test_report")
    assert report.count() == 11 and report.where("status = 'warn'").count() > 0


def test_records_set_aside_keep_their_message(spark, tmp_path):
    bodies = ['{"VendorID": "2"}', '{"vendorId": " 7"}', '{"VendorID": "CMT", "extra": 1}', "[]", None]  # made up
    messages = spark.createDataFrame(
        [(0, i, b"k", b and b.encode(), None) for i, b in enumerate(bodies)],
        "partition int, offset bigint, key binary, value binary, timestamp timestamp",
    )
    good, aside = rides.convert_rides(messages, str(tmp_path / "records"))
    assert [r.vendorId for r in good.collect()] == [2]
    assert sorted((r.offset, r.value.decode()) for r in aside.collect()) == [(1, bodies[1]), (2, bodies[2])]


def test_points_nearby_equal_all_pairs(spark):
    places = spark.createDataFrame(
        [(i, (i * 37 % 1700) / 10 - 85, (i * 101 % 3600) / 10 - 180) for i in range(4000)] + [(-1, None, None)],
        "id int, latitude double, longitude double",
    )
    points = [("a", 0.0, 0.0), ("b", 60.2, 24.9), ("c", -84.0, 170.0), ("d", 60.0, 25.0)]
    got = near_points(places, spark.createDataFrame(points, "code string, latitude double, longitude double"), 400)
    want = {(r.id, code) for code, lat, lon in points
            for r in near_point(places, "latitude", "longitude", lat, lon, 400).collect()}
    found = [(r.id, r.code) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 20
