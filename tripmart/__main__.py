"""Command line: build the star for one or more monthly periods, add single days, or build a clean star.

    python -m tripmart build --input <folder> --output <root> [--period 2018-07 ...]
        [--compat] [--csv TRIPS READINGS ZONES --nta-json NTAS]
    python -m tripmart add-days --input <folder> --output <root> --day 2018-07-04 [--day ...]
    python -m tripmart clean --input <folder> --output <root> [--period 2018-07]

With one period the star is written under ``<root>``; with several, under ``<root>/yyyy-MM``
each. The quality report is printed, and the run exits with status 1 after writing when any
check fails, so a scheduler sees the failure. ``clean`` fails only if an hour has no reading.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from tripmart.operators.quality import QualityGateError
from tripmart.plans import jobs
from tripmart.plans.clean import build_clean_star
from tripmart.plans.daily import load_days
from tripmart.settings import Period
from tripmart.sources.readers import read_raw_files, read_raw_tables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="build, write and check the star")
    build.add_argument("--input", help="folder with the four raw Parquet tables")
    build.add_argument("--csv", nargs=3, metavar=("TRIPS", "READINGS", "ZONES"))
    build.add_argument("--nta-json", help="positional JSON document of neighbourhoods")
    build.add_argument("--output", required=True, help="output root")
    build.add_argument("--period", action="append", default=None, help="yyyy-MM, repeatable")
    build.add_argument("--compat", action="store_true", help="legacy lookups: year ignored, drop-off with pickup month")
    days = commands.add_parser("add-days", help="add days to a star that grows by the day, or load them again")
    days.add_argument("--input", required=True, help="folder with the four raw Parquet tables")
    days.add_argument("--output", required=True, help="output root")
    days.add_argument("--day", action="append", required=True, type=date.fromisoformat, help="yyyy-MM-dd, repeatable")
    clean = commands.add_parser("clean", help="build a star without missing values and repeated rows")
    clean.add_argument("--input", required=True, help="folder with the four raw Parquet tables")
    clean.add_argument("--output", required=True, help="output root")
    clean.add_argument("--period", default="2018-07", help="yyyy-MM")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName("tripmart-build").getOrCreate()
    if args.command == "add-days":
        load_days(spark, read_raw_tables(spark, args.input), args.output, args.day).show(3 * len(args.day), truncate=False)
        return 0
    if args.command == "clean":
        try:
            build_clean_star(spark, read_raw_tables(spark, args.input), args.output, Period.parse(args.period)).show(truncate=False)
        except QualityGateError as failure:
            print(failure, file=sys.stderr)
            return 1
        return 0
    if args.csv:
        if not args.nta_json:
            raise SystemExit("--csv needs --nta-json")
        raw = read_raw_files(spark, *args.csv, args.nta_json)
    elif args.input:
        raw = read_raw_tables(spark, args.input)
    else:
        raise SystemExit("give --input or --csv")
    periods = [Period.parse(p) for p in (args.period or ["2018-07"])]
    if len(periods) > 1:
        report = jobs.backfill_periods(spark, raw, args.output, periods, compat=args.compat)
        report.show(truncate=False)
        failed = [p.label for p in periods if not jobs.gate_passed(spark, f"{args.output.rstrip('/')}/{p.label}")]
        if failed:
            print(f"quality gate failed for {', '.join(failed)}", file=sys.stderr)
        return int(bool(failed))
    try:
        report = jobs.run_star_build(spark, raw, args.output, periods[0], compat=args.compat)
    except QualityGateError as failure:
        spark.read.parquet(f"{args.output.rstrip('/')}/{jobs.GATE}").show(truncate=False)
        print(failure, file=sys.stderr)
        return 1
    report.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
