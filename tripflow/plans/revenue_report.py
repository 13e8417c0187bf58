"""Command-line job: monthly revenue per pickup location, month and service.

    spark-submit --py-files tripflow.zip tripflow/plans/revenue_report.py \\
        --input_green 'lake/green/*/*' --input_yellow 'lake/yellow/*/*' --output reports/revenue

Reads the green and yellow Parquet inputs, unions them on their shared columns and
writes the report as a single Parquet file, replacing earlier output. With
``--mode errorifexists`` the job stops instead if there is any.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripflow.plans.reports import monthly_location_revenue
from tripflow.session import configure
from tripflow.sources.files import write_sized


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input_green", required=True)
    parser.add_argument("--input_yellow", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--mode", choices=["errorifexists", "overwrite"], default="overwrite")
    args = parser.parse_args(argv)
    # A batch command needs no web UI; it stays off.
    spark = configure(
        SparkSession.builder.appName("monthly-location-revenue")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    report = monthly_location_revenue(
        spark.read.parquet(args.input_green), spark.read.parquet(args.input_yellow)
    )
    write_sized(report, args.output, 1, mode=args.mode)


if __name__ == "__main__":
    main()
