"""Command-line entry point a scheduler calls once per day.

    python -m fleetlake.cli --day 2024-03-05 --input s3a://bucket/data --output s3a://bucket/processed

The day is required and must be a valid ``yyyy-MM-dd`` date; it is checked
before anything is read. The job reads that day's uploaded files, writes
the vehicle, operating_period and joined tables under ``--output`` (failing
if they exist) and exits with status 0, or non-zero on any failure. The
session is released at the end either way.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession


def _day(text: str) -> dt.date:
    try:
        if len(text) != 10:
            raise ValueError(text)
        return dt.date.fromisoformat(text)
    except ValueError:
        raise argparse.ArgumentTypeError(f"not a yyyy-MM-dd day: {text!r}") from None


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetlake", description="Run the daily fleet job for one day.")
    p.add_argument("--day", required=True, type=_day, help="data day, yyyy-MM-dd")
    p.add_argument("--input", required=True, help="folder of uploaded yyyy-MM-dd-*.json files")
    p.add_argument("--output", required=True, help="output root for the three tables")
    p.add_argument("--master", default=None, help="Spark master; leave unset under spark-submit")
    return p


def run(spark: SparkSession, argv: list[str]) -> DataFrame:
    """Parse ``argv`` and run the daily job in an existing session; returns the joined table."""
    from fleetlake.plans.loads import daily_etl

    args = parser().parse_args(argv)
    return daily_etl(spark, args.input, args.day, args.output.rstrip("/"))


def main(argv: list[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    try:
        args = parser().parse_args(argv)
    except SystemExit as exc:
        return int(exc.code or 2)
    from fleetlake.session import build_session

    spark = build_session("fleetlake-daily", master=args.master)
    try:
        run(spark, argv)
        return 0
    except Exception as exc:
        print(f"fleetlake: daily job for {args.day} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
