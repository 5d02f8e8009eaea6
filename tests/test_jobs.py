"""Whole jobs: rerun after a stop, refusing incomplete output, the gate, backfill, round trips."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.conftest import table_folder
from tripmart import schemas
from tripmart.__main__ import main
from tripmart.operators.quality import QualityGateError
from tripmart.plans import jobs
from tripmart.plans.sinks import (
    read_star_partition,
    read_star_table,
    read_typed,
    write_partitioned,
    write_star_table,
)
from tripmart.plans.star import build_star
from tripmart.settings import Period, shared_folder
from tripmart.sources.readers import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_tables(spark, table_folder("sf0.001"))


def _files(folder: str) -> set[str]:
    found = set()
    for root, _, files in os.walk(folder):
        found.update(os.path.relpath(os.path.join(root, f), folder) for f in files)
    return found


def test_rerun_discards_a_stopped_attempt(spark, scratch, raw):
    root = os.path.join(scratch, "restart")
    first = {r.table_name: r.row_count for r in jobs.run_star_build(
        spark, raw, root, fail_on_gate=False).collect()}
    # Leave what a stopped attempt leaves behind: a stale data file, uncommitted task output
    # and a manifest that still says the run is in progress.
    stale = os.path.join(root, "trips", "PU_location_id=999", "DO_location_id=999")
    os.makedirs(stale)
    with open(os.path.join(stale, "part-stale.parquet"), "wb") as handle:
        handle.write(b"left over")
    os.makedirs(os.path.join(root, "temperatures", "_temporary", "0"))
    jobs._write_manifest(spark, root, "stopped", Period.month(2018, 7), "building")
    with pytest.raises(jobs.StarIncompleteError):
        jobs.read_star(spark, root)

    report = jobs.restart_star_build(spark, raw, root, fail_on_gate=False).collect()
    assert {r.table_name: r.row_count for r in report} == first
    assert not any(
        part in path for path in _files(root) for part in ("PU_location_id=999", "part-stale", "_temporary"))
    star = jobs.read_star(spark, root)
    assert star.trips.count() == first["trips"]
    again = jobs.restart_star_build(spark, raw, root, fail_on_gate=False).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, report))


def test_failed_gate_raises_after_writing(spark, scratch, raw):
    root = os.path.join(scratch, "gate")
    with pytest.raises(QualityGateError):
        jobs.run_star_build(spark, raw, root, fail_on_gate=True)
    assert jobs.run_status(spark, root) == "complete"
    gate = spark.read.parquet(os.path.join(root, jobs.GATE))
    assert gate.where(~F.col("passed")).count() > 0


def test_backfill_writes_one_folder_per_period(spark, scratch, raw):
    root = os.path.join(scratch, "backfill")
    periods = [Period.month(2018, 6), Period.month(2018, 7)]
    report = {(r.period, r.table_name): r.row_count
              for r in jobs.backfill_periods(spark, raw, root, periods).collect()}
    assert sorted(os.listdir(root)) == ["2018-06", "2018-07"]
    july = build_star(raw, Period.month(2018, 7))
    assert report[("2018-07", "trips")] == july.trips.count()
    before = {p: os.path.getmtime(os.path.join(root, "2018-07", p))
              for p in _files(os.path.join(root, "2018-07"))}
    jobs.backfill_periods(spark, raw, root, [Period.month(2018, 6)]).collect()
    after = {p: os.path.getmtime(os.path.join(root, "2018-07", p))
             for p in _files(os.path.join(root, "2018-07"))}
    assert before == after


def test_backfill_reads_one_month_per_build(spark, raw):
    by_month = jobs._inputs_by_month(spark, raw)
    july = jobs._inputs_of(by_month, Period.month(2018, 7), compat=False)
    folders = {os.path.basename(os.path.dirname(path)) for path in july.readings.inputFiles()}
    assert folders >= {"input_month=201807"}
    plan = july.readings._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(input_month" in plan
    assert july.readings.columns == raw.readings.columns and july.trips.columns == raw.trips.columns


def test_one_pickup_zone_is_read_from_its_own_folder(spark, scratch):
    root = os.path.join(scratch, "one-zone")
    rows = [(1, 2018070100, 2018070100, 1, 1.0, zone, 5, 1) + (1.0,) * 7 for zone in (87, 87, 88)]
    write_star_table(spark.createDataFrame(rows, schemas.TRIP_FACT), root, "trips")
    zone = read_star_partition(spark, root, "trips", 87)
    assert sorted(map(tuple, zone.collect())) == rows[:2]
    assert all("PU_location_id=87" in path for path in zone.inputFiles())
    assert read_star_partition(spark, root, "trips", 99).collect() == []


def test_jobs_need_a_shared_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_sink_round_trip_keeps_null_and_slashed_partition_values(spark, scratch):
    rows = [
        (1, "Queens", "Q1", "Corona", "N/A"),
        (2, "Bronx", "X1", "Allerton", None),
        (3, "Bronx", "X1", "Allerton", "Boro Zone"),
        (3, "Bronx", "X1", "Allerton", "Boro Zone"),
    ]
    locations = spark.createDataFrame(rows, schemas.LOCATIONS)
    root = os.path.join(scratch, "sink")
    write_star_table(locations, root, "locations")
    write_star_table(locations, root, "locations")  # a second write replaces the first
    back = read_star_table(spark, root, "locations")
    assert back.columns == schemas.LOCATIONS.fieldNames()
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_trip_fact_by_pickup_zone_is_sorted_and_pruned(spark, scratch, raw):
    trips = build_star(raw).trips
    path = os.path.join(scratch, "by-zone")
    write_partitioned(trips, path, ("PU_location_id",), sort_within=("DO_location_id",))
    back = read_typed(spark, path, schemas.TRIP_FACT)
    assert back.count() == trips.count()
    one_zone = back.where(F.col("PU_location_id") == 87)
    plan = one_zone._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(PU_location_id" in plan
    zone_file = next(
        os.path.join(root, f)
        for root, _, files in os.walk(os.path.join(path, "PU_location_id=87"))
        for f in files
        if f.endswith(".parquet")
    )
    drop_offs = [r[0] for r in spark.read.parquet(zone_file).select("DO_location_id").collect()]
    assert drop_offs == sorted(drop_offs, key=lambda v: (v is not None, v))


def test_folders_get_one_file_each_however_large_the_table(spark, scratch):
    path = os.path.join(scratch, "one-file")
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "2k")  # the table is large compared with this
    try:
        table = spark.range(0, 40_000, 1, 8).selectExpr("id % 5 AS a", "id % 3 AS b", "id")
        write_partitioned(table, path, ["a", "b"])
        assert spark.conf.get(setting) == "2k"
    finally:
        spark.conf.set(setting, previous)
    back = spark.read.parquet(path)
    assert back.count() == 40_000 and len(back.inputFiles()) == 15


def test_write_replaces_all_partitions_under_dynamic_overwrite(spark, scratch):
    path = os.path.join(scratch, "replaced")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for value in ("a", "b"):
            write_partitioned(spark.createDataFrame([(value, 1)], "part string, n int"), path, ["part"])
        assert [tuple(r) for r in spark.read.parquet(path).select("part", "n").collect()] == [("b", 1)]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_command_line_reports_a_failed_gate_of_several_periods(spark, scratch):
    root = os.path.join(scratch, "several")
    status = main(["build", "--input", table_folder("sf0.001"), "--output", root, "--period", "2018-06", "--period", "2018-07"])
    assert status == 1
    assert all(os.path.exists(os.path.join(root, month, "trips", "_SUCCESS")) for month in ("2018-06", "2018-07"))
