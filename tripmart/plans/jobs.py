"""Whole jobs: build, write and check the star for a period; rerun safely; backfill periods.

Layout under an output root::

    root/times/weekday=.../             dimension of observed hours
    root/locations/service_zone=.../    zone-to-neighbourhood bridge
    root/trips/PU_location_id=.../DO_location_id=.../
    root/temperatures/location_id=.../
    root/unparsed_trips/                raw trip rows whose times do not parse (quarantine)
    root/_stats/, root/_gate/           per-table statistics and quality-gate report of the run
    root/_run/                          run manifest: 'building' while running, then 'complete'

The dimensions are written first and read back, so the facts are keyed against the stored
dimension (its lineage is cut there and it is computed once). Statistics and the gate are then
computed from the written folders, never from the plans that produced them. A rerun replaces
every folder, so nothing from a stopped attempt survives it; while a run is in progress the
manifest says 'building', so readers do not take a half-written star as complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.keys import month_of, months_between_keys
from tripmart.functions.parsing import parse_date, parse_date_time
from tripmart.operators.diagnostics import unparsed_trip_rows
from tripmart.operators.dimensions import dim_locations, dim_times
from tripmart.operators.facts import (
    fact_temperatures,
    fact_temperatures_compat,
    fact_trips,
    fact_trips_compat,
    trip_hour_keys,
)
from tripmart.operators.joins import broadcast_if_small, time_keys
from tripmart.operators.quality import QualityGateError, gate_from_stats, table_stats
from tripmart.operators.staging import stage_readings, stage_trips
from tripmart.plans.sinks import is_committed, path_exists, read_star_table, write_star_table
from tripmart.plans.star import Star
from tripmart.schemas import STAR_TABLES, TRIP_FACT
from tripmart.settings import JULY_2018, Period, work_folder
from tripmart.sources.readers import RawInputs

MANIFEST = "_run"
STATS = "_stats"
GATE = "_gate"
QUARANTINE = "unparsed_trips"


class StarIncompleteError(RuntimeError):
    """Raised when a star folder is read before a run has completed it."""


def _write_manifest(spark: SparkSession, root: str, run_id: str, period: Period, status: str) -> None:
    row = [(run_id, period.label, status, datetime.now().isoformat(timespec="seconds"))]
    manifest = spark.createDataFrame(row, "run_id string, period string, status string, at string")
    manifest.coalesce(1).write.mode("overwrite").json(f"{root}/{MANIFEST}")


def run_status(spark: SparkSession, root: str) -> str | None:
    """Status of the last run recorded under ``root``: 'building', 'complete' or None."""
    path = f"{root.rstrip('/')}/{MANIFEST}"
    if not (path_exists(spark, path) and is_committed(spark, path)):
        return None
    rows = spark.read.schema("run_id string, period string, status string, at string").json(path)
    statuses = [row["status"] for row in rows.select("status").collect()]
    return statuses[0] if len(statuses) == 1 else None


def read_star(spark: SparkSession, root: str) -> Star:
    """The star written under ``root``; refuses a folder whose last run did not complete."""
    root = root.rstrip("/")
    if run_status(spark, root) != "complete":
        raise StarIncompleteError(f"no completed star under {root}")
    for name in STAR_TABLES:
        if not is_committed(spark, f"{root}/{name}"):
            raise StarIncompleteError(f"{root}/{name} was not committed")
    return Star(*(read_star_table(spark, root, name) for name in STAR_TABLES))


def build_report(stats: DataFrame, gate: DataFrame) -> DataFrame:
    """(table_name, row_count, missing_values, gate_passed) with the gate verdict on every row.

    The verdict is one boolean over the handful of gate rows.
    """
    passed = bool(gate.agg(F.bool_and("passed")).first()[0])
    return stats.select(
        "table_name", "row_count", "missing_values", F.lit(passed).alias("gate_passed")
    )


def run_star_build(
    spark: SparkSession,
    raw: RawInputs,
    output_root: str,
    period: Period = JULY_2018,
    compat: bool = False,
    match_borough: bool = False,
    quarantine: bool = True,
    fail_on_gate: bool = True,
) -> DataFrame:
    """Build the star for ``period``, write it under ``output_root``, then run the quality gate.

    Returns the report read back from the run's folders. With ``fail_on_gate`` a failed check
    raises ``QualityGateError`` after everything, report included, has been written.
    """
    root = output_root.rstrip("/")
    run_id = uuid.uuid4().hex
    _write_manifest(spark, root, run_id, period, "building")

    readings = stage_readings(raw.readings)
    trips = stage_trips(raw.trips)

    write_star_table(dim_times(readings, period), root, "times")
    times = read_star_table(spark, root, "times")
    write_star_table(dim_locations(raw.zones, raw.ntas, match_borough=match_borough), root, "locations")
    locations = read_star_table(spark, root, "locations")

    if compat:
        trip_fact = fact_trips_compat(trips, times, period)
        temperature_fact = fact_temperatures_compat(readings, times, locations, period)
    else:
        trip_fact = fact_trips(trips, times, period)
        temperature_fact = fact_temperatures(readings, times, locations, period)
    write_star_table(trip_fact, root, "trips")
    write_star_table(temperature_fact, root, "temperatures")
    if quarantine:
        unparsed_trip_rows(raw.trips).write.mode("overwrite").parquet(f"{root}/{QUARANTINE}")

    written = {name: read_star_table(spark, root, name) for name in STAR_TABLES}
    table_stats(written).coalesce(1).write.mode("overwrite").parquet(f"{root}/{STATS}")
    stats = spark.read.parquet(f"{root}/{STATS}")
    gate_from_stats(stats, period).coalesce(1).write.mode("overwrite").parquet(f"{root}/{GATE}")
    gate = spark.read.parquet(f"{root}/{GATE}")
    _write_manifest(spark, root, run_id, period, "complete")

    report = build_report(stats, gate)
    if fail_on_gate:
        failed = gate.where(~F.col("passed")).collect()
        if failed:
            names = ", ".join(f"{r['check_name']}/{r['table_name']}" for r in failed)
            raise QualityGateError(f"quality gate failed for {root}: {names}")
    return report


def gate_passed(spark: SparkSession, root: str) -> bool:
    """Whether the last build under ``root`` passed every check of its quality gate."""
    return spark.read.parquet(f"{root.rstrip('/')}/{GATE}").where(~F.col("passed")).isEmpty()


def restart_star_build(
    spark: SparkSession,
    raw: RawInputs,
    output_root: str,
    period: Period = JULY_2018,
    compat: bool = False,
    fail_on_gate: bool = True,
) -> DataFrame:
    """Rerun the build after a stop at any point, leaving exactly one complete result.

    A stopped attempt leaves the manifest at 'building' (or no manifest, or uncommitted
    folders). The rerun rewrites every folder in overwrite mode, which removes that attempt's
    files, committed or not, before the new ones are committed; counts come from the folders.
    """
    return run_star_build(
        spark, raw, output_root, period=period, compat=compat, fail_on_gate=fail_on_gate
    )


def _inputs_by_month(spark: SparkSession, raw: RawInputs, output_root: str = "") -> RawInputs:
    """Raw trips and readings kept in the shared folder, in one partition per ``input_month``.

    They replace those of the last run for the same ``output_root``.

    The month is yyyyMM of the pickup or of the reading. It is NULL for trips with a time that does
    not parse, which every build reports. Readings without a date belong to no period.
    """
    folder = work_folder(spark, "inputs_by_month", output_root)
    trip_dates = {"pickup": parse_date_time("PU_date"), "dropoff": parse_date_time("DO_date")}
    trips = raw.trips.withColumns(trip_dates).withColumn(
        "input_month", F.when(F.col("dropoff").isNotNull(), month_of("pickup"))
    ).drop("pickup", "dropoff")
    readings = raw.readings.withColumn("input_month", month_of(parse_date("date")))
    readings = readings.where(F.col("input_month").isNotNull())

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("input_month").parquet(
            f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    return replace(raw, trips=stored(trips, "trips"), readings=stored(readings, "readings"))


def _inputs_of(by_month: RawInputs, period: Period, compat: bool) -> RawInputs:
    """The inputs that a build of ``period`` can use; the legacy lookups take that month of any year."""
    month = F.col("input_month")
    if compat:
        wanted = month % 100 == period.start.month
    else:
        last = period.end - timedelta(microseconds=1)
        wanted = month.between(
            period.start.year * 100 + period.start.month, last.year * 100 + last.month
        )
    return replace(
        by_month,
        trips=by_month.trips.where(wanted | month.isNull()).drop("input_month"),
        readings=by_month.readings.where(wanted).drop("input_month"),
    )


def backfill_reconciliation(
    spark: SparkSession, raw: RawInputs, output_root: str, periods: Iterable[Period]
) -> DataFrame:
    """What monthly builds drop at month ends: trips that start in one month and end in the next.

    One row per period: ``kept_trips`` of its monthly build, ``crossing_trips`` into the next
    month, and how many of these are ``recoverable_trips`` because both their hours have readings.
    The recoverable trips are written as trip fact rows under ``output_root/crossing_trips``,
    replacing those of an earlier run; folders of monthly builds are not touched.

    Trips are first counted per pair of hours and these counts are kept, so that only they meet
    the lookups and no condition on a month repeats the text parse of every trip.
    """
    periods = list(periods)
    span = Period(
        min(period.start for period in periods), max(period.next_month().end for period in periods)
    )
    times = dim_times(stage_readings(raw.readings), span)
    keyed = trip_hour_keys(stage_trips(raw.trips))
    path = f"{output_root.rstrip('/')}/hour_pairs"
    keyed.groupBy("PU_date_id", "DO_date_id").agg(F.count(F.lit(1)).alias("trips")).write.mode("overwrite").parquet(path)

    labels = [period.start.year * 100 + period.start.month for period in periods]
    known = time_keys(times, span)
    pickup = known.select(F.col("time_id").alias("PU_date_id"), F.lit(True).alias("pickup_known"))
    dropoff = known.select(F.col("time_id").alias("DO_date_id"), F.lit(True).alias("dropoff_known"))
    months = months_between_keys("PU_date_id", "DO_date_id")
    pairs = (
        spark.read.parquet(path)
        .withColumn("month", (F.col("PU_date_id") / 10_000).cast("int"))
        .where(F.col("month").isin(labels))
        .join(pickup, "PU_date_id", "left")
        .join(dropoff, "DO_date_id", "left")
        .withColumn("known", F.col("pickup_known").isNotNull() & F.col("dropoff_known").isNotNull())
        .withColumns({"stays": months == 0, "crosses": months == 1})
    )

    recoverable = broadcast_if_small(
        pairs.where("crosses AND known").select("PU_date_id", "DO_date_id")
    ).alias("pair")
    # Times in different months differ in the text before the first slash, so most trips need no second parse.
    pickup_month, dropoff_month = (F.substring_index(name, "/", 1) for name in ("PU_date", "DO_date"))
    trip = trip_hour_keys(stage_trips(raw.trips.where(pickup_month != dropoff_month))).alias("trip")
    same_hours = [F.col(f"trip.{key}").eqNullSafe(F.col(f"pair.{key}")) for key in ("PU_date_id", "DO_date_id")]
    trip.join(recoverable, same_hours, "left_semi").select(*TRIP_FACT.fieldNames()).write.mode(
        "overwrite"
    ).parquet(f"{output_root.rstrip('/')}/crossing_trips")

    counts = pairs.groupBy("month").agg(
        F.sum(F.expr("IF(stays AND known, trips, 0)")).alias("kept_trips"),
        F.sum(F.expr("IF(crosses, trips, 0)")).alias("crossing_trips"),
        F.sum(F.expr("IF(crosses AND known, trips, 0)")).alias("recoverable_trips"),
    )
    listed = spark.createDataFrame(
        [(period.label, label) for period, label in zip(periods, labels)], "period string, month int"
    )
    return listed.join(counts, "month", "left").select(
        "period",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name)
          for name in ("kept_trips", "crossing_trips", "recoverable_trips")],
    )


def backfill_periods(
    spark: SparkSession,
    raw: RawInputs,
    output_root: str,
    periods: Iterable[Period],
    compat: bool = False,
) -> DataFrame:
    """Build the star once per period under ``output_root/yyyy-MM``; one report row per table.

    Each period has its own folder, so rerunning one period replaces only that folder. The
    loop runs over the (few) periods on the driver; each iteration is a distributed job. The raw
    inputs are first written by month, so that each build scans its own months only.
    """
    periods = list(periods)
    by_month = _inputs_by_month(spark, raw, output_root.rstrip("/"))
    reports = []
    for period in periods:
        report = run_star_build(
            spark, _inputs_of(by_month, period, compat), f"{output_root.rstrip('/')}/{period.label}",
            period=period, compat=compat, fail_on_gate=False,
        )
        reports.append(
            report.select(F.lit(period.label).alias("period"), "table_name", "row_count")
        )
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result
