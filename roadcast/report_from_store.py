"""Run the weekday-hour report on CSV objects in one or two object stores.

    python -m roadcast.report_from_store --readings-bucket roads --readings conditions/a.csv \\
        --incidents-bucket roads --incidents accidents/a.csv --readings-endpoint https://one:9000 ...

Keys come from the environment: READINGS_ACCESS_KEY, READINGS_SECRET_KEY, INCIDENTS_ACCESS_KEY and
INCIDENTS_SECRET_KEY; without them, Hadoop looks for credentials where it usually does.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from roadcast.jobs.ingest import weekday_hour_report_from_store
from roadcast.sources.object_store import ObjectStore


def parse_stores(arguments: list[str] | None = None) -> tuple[argparse.Namespace, dict[str, ObjectStore]]:
    """The command's arguments, and the store of each feed."""
    parser = argparse.ArgumentParser(prog="python -m roadcast.report_from_store", description=__doc__.splitlines()[0])
    for feed in ("readings", "incidents"):
        parser.add_argument(f"--{feed}", nargs="+", required=True, metavar="OBJECT", help=f"names of the {feed} objects")
        parser.add_argument(f"--{feed}-bucket", required=True)
        parser.add_argument(f"--{feed}-endpoint")
        parser.add_argument(f"--{feed}-tls", action=argparse.BooleanOptionalAction, default=True)
    parser.add_argument("--scheme", choices=["s3a", "file"], default="s3a", help="file: buckets are mounted folders")
    args = parser.parse_args(arguments)
    stores = {feed: ObjectStore(
        bucket=getattr(args, f"{feed}_bucket"), endpoint=getattr(args, f"{feed}_endpoint"),
        access_key=os.environ.get(f"{feed.upper()}_ACCESS_KEY"), secret_key=os.environ.get(f"{feed.upper()}_SECRET_KEY"),
        tls=getattr(args, f"{feed}_tls"), scheme=args.scheme) for feed in ("readings", "incidents")}
    return args, stores


def main(arguments: list[str] | None = None) -> None:
    args, stores = parse_stores(arguments)
    spark = SparkSession.builder.appName("roadcast report from store").getOrCreate()
    weekday_hour_report_from_store(spark, stores["readings"], args.readings, args.incidents, stores["incidents"]).show(168)


if __name__ == "__main__":
    main()
