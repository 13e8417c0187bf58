"""Command-line jobs.

    spark-submit tripflow/cli.py backfill --service yellow --years 2020 2021 \\
        --months 1 2 3 --sources '/landing/yellow_tripdata_2021-0*.csv.gz' --lake /lake/trips
    spark-submit tripflow/cli.py build-warehouse --green /lake/green --yellow /lake/yellow \\
        --zones /seeds/taxi_zone_lookup.csv --database trips_dw --location /warehouse/trips_dw.db

``backfill`` loads the chosen months of one service's monthly files into the lake,
replacing only those months' partitions, so a rerun changes nothing. ``build-warehouse``
builds the seed, staged views, zone dimension, trip fact and revenue mart, then runs the
data tests and exits non-zero when an error-severity test fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripflow import schemas
from tripflow.operators.quality import DataTestFailure
from tripflow.plans.warehouse import build_warehouse
from tripflow.session import configure
from tripflow.sources.lake import backfill


def _read_any(spark: SparkSession, path: str):
    if path.endswith((".csv", ".csv.gz")):
        return spark.read.option("header", True).csv(path)
    return spark.read.parquet(path)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="tripflow jobs")
    sub = parser.add_subparsers(dest="command", required=True)

    bf = sub.add_parser("backfill", help="load months of monthly files into the lake")
    bf.add_argument("--service", required=True, choices=sorted(schemas.FEEDS))
    bf.add_argument("--years", type=int, nargs="+", required=True)
    bf.add_argument("--months", type=int, nargs="+", default=list(range(1, 13)))
    bf.add_argument("--sources", nargs="+", required=True)
    bf.add_argument("--lake", required=True)

    wh = sub.add_parser("build-warehouse", help="build the models and run the data tests")
    wh.add_argument("--green", required=True)
    wh.add_argument("--yellow", required=True)
    wh.add_argument("--zones", required=True)
    wh.add_argument("--database", required=True)
    wh.add_argument("--location", required=True)

    args = parser.parse_args(argv)
    # Batch commands need no web UI; it stays off.
    spark = configure(
        SparkSession.builder.appName(f"tripflow-{args.command}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.command == "backfill":
        backfill(spark, args.sources, args.lake, args.service, schemas.FEEDS[args.service],
                 args.years, args.months)
        return 0
    green = spark.read.schema(schemas.GREEN).parquet(args.green)
    yellow = spark.read.schema(schemas.YELLOW).parquet(args.yellow)
    try:
        _, report = build_warehouse(spark, green, yellow, _read_any(spark, args.zones),
                                    args.database, args.location)
    except DataTestFailure as failure:
        print(failure, file=sys.stderr)
        return 1
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
