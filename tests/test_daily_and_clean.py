"""Stars that grow by the day, clean stars, and streams without repeated trips."""

from __future__ import annotations

import os
import time
from collections import Counter
from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import table_folder
from tripmart import schemas
from tripmart.__main__ import main
from tripmart.operators.quality import check_no_missing
from tripmart.operators.staging import stage_trips
from tripmart.plans import clean, daily
from tripmart.plans.sinks import read_typed
from tripmart.plans.star import build_star
from tripmart.settings import JULY_2018, Period
from tripmart.sources.readers import read_raw_tables
from tripmart.streaming import unique
from tripmart.streaming.jobs import read_file_stream

DAYS = [date(2018, 7, 3) + timedelta(days=n) for n in range(3)]
THREE_DAYS = Period(JULY_2018.start + timedelta(days=2), JULY_2018.start + timedelta(days=5))


@pytest.fixture(scope="module")
def raw(spark):
    return read_raw_tables(spark, table_folder("sf0.001"))


def _rows(star) -> dict[str, Counter]:
    return {name: Counter(map(str, table.collect())) for name, table in star.tables().items()}


def test_days_in_any_order_give_the_star_of_their_period(spark, scratch, raw):
    expected = _rows(build_star(raw, THREE_DAYS))
    for name, loads in {"at-once": [DAYS], "in-order": [[d] for d in DAYS], "later-first": [[DAYS[2]], [DAYS[0], DAYS[1]]]}.items():
        for days in loads:
            report = daily.load_days(spark, raw, f"{scratch}/{name}", days).collect()
            assert len(report) == 3 * len(days)
        assert _rows(daily.read_daily_star(spark, f"{scratch}/{name}")) == expected


def test_a_day_loaded_again_replaces_only_itself(spark, scratch, raw):
    root = f"{scratch}/again"
    daily.load_days(spark, raw, root, DAYS)
    whole = _rows(daily.read_daily_star(spark, root))
    empty = replace(raw, trips=raw.trips.limit(0), readings=raw.readings.limit(0))
    cleared = daily.load_days(spark, empty, root, [DAYS[1]]).collect()
    assert {r.rows_added for r in cleared} == {0}
    others = daily.read_daily_star(spark, root)
    assert {r.day for r in others.times.select("day").distinct().collect()} == {3, 5}
    # Twice, so that the slot of the first load is used again.
    for _ in range(2):
        daily.load_days(spark, raw, root, [DAYS[1]])
        assert _rows(daily.read_daily_star(spark, root)) == whole


def test_clean_star_has_no_missing_cells(spark, scratch, raw):
    root = f"{scratch}/clean"
    report = {r.table_name: r for r in clean.build_clean_star(spark, raw, root, fail_on_missing_hours=False).collect()}
    schemas_by_name = {name: schema for name, (schema, _) in schemas.STAR_LAYOUT.items()}
    tables = {name: read_typed(spark, f"{root}/clean/{name}", schema) for name, schema in schemas_by_name.items()}
    assert all(r.passed for r in check_no_missing(tables).collect())
    assert {name: table.count() for name, table in tables.items()} == {name: r.kept for name, r in report.items()}
    aside = spark.read.parquet(f"{root}/quarantine/trips")
    assert aside.count() == report["trips"].quarantined and aside.where(F.size("missing_columns") == 0).isEmpty()
    twice = replace(raw, trips=raw.trips.union(raw.trips), readings=raw.readings.union(raw.readings))
    again = clean.build_clean_star(spark, twice, root, fail_on_missing_hours=False).collect()
    assert {r.table_name: (r.kept, r.quarantined) for r in again} == {n: (r.kept, r.quarantined) for n, r in report.items()}


def test_clean_star_reads_trips_once(spark, scratch, raw):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    trips = raw.trips.mapInArrow(counted, raw.trips.schema)
    clean.build_clean_star(spark, replace(raw, trips=trips), f"{scratch}/clean-once", fail_on_missing_hours=False)
    assert seen.value == raw.trips.count()


def test_command_line(spark, scratch):
    folder = table_folder("sf0.001")
    assert main(["add-days", "--input", folder, "--output", f"{scratch}/cli-days", "--day", "2018-07-04"]) == 0
    # Some hours of the smallest tables have no reading.
    assert main(["clean", "--input", folder, "--output", f"{scratch}/cli-clean"]) == 1


def test_repeated_trips_leave_a_stream_once(spark, scratch, raw):
    """Files arrive in two runs; every trip comes three times, one copy in a later file."""
    landing, out, progress = (f"{scratch}/unique/{name}" for name in ("landing", "out", "progress"))
    os.makedirs(landing)
    table = pq.read_table(os.path.join(table_folder("sf0.001"), "taxi_trips.parquet"))
    size = -(-table.num_rows // 6)
    for run in (range(3), range(3, 7)):
        for i in run:
            piece = table.slice(max(0, i * size - 40), size + 40)
            pq.write_table(piece, f"{landing}/part-{i}.parquet")
            time.sleep(0.05)
        stream = read_file_stream(spark, landing, schemas.TRIPS)
        unique.start_unique_trips_stream(stream, out, progress).awaitTermination()

    def counted(table) -> Counter:
        """Rows by value; adding 0.0 makes -0.0 the same text as 0.0, to which it is equal."""
        return Counter(str([v + 0.0 if isinstance(v, float) else v for v in row]) for row in table.collect())

    found = counted(unique.read_unique_trips(spark, out))
    staged = stage_trips(raw.trips).select(*schemas.TRIPS.fieldNames()).where(JULY_2018.contains(F.col("PU_date")))
    expected = counted(staged)
    assert set(found) == set(expected)
    # Only late copies may come again; here they are a handful.
    assert sum(found.values()) - len(found) < 0.02 * len(found)
