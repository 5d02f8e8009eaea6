"""Streams give the batch results, whatever the batch sizes, arrival order and restarts."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import table_folder
from tripmart import schemas
from tripmart.operators import analysis
from tripmart.operators.dimensions import dim_locations
from tripmart.plans import catalog, catalog_sql
from tripmart.plans.star import build_star
from tripmart.sources.readers import read_raw_tables
from tripmart.streaming import jobs as streams


def _land(source: str, folder: str, pieces: int, first: int = 0, last: int | None = None) -> None:
    """Copy row ranges of one Parquet table into ``folder`` as separate files, in file order."""
    table = pq.read_table(source)
    size = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for index in range(first, pieces if last is None else last):
        chunk = table.slice(index * size, size)
        pq.write_table(chunk, os.path.join(folder, f"part-{index:03d}.parquet"))
        time.sleep(0.05)  # distinct modification times keep arrival order


@pytest.fixture(scope="module")
def small(spark):
    folder = table_folder("sf0.001")
    raw = read_raw_tables(spark, folder)
    star = build_star(raw)
    return folder, raw, star


def test_trip_fact_stream_survives_restart(spark, scratch, small):
    folder, raw, star = small
    base = os.path.join(scratch, "stream-trips")
    landing = os.path.join(base, "landing")
    times = star.times.cache()
    # First run sees two of five files, then stops; the rerun picks up the rest.
    _land(os.path.join(folder, "taxi_trips.parquet"), landing, 5, 0, 2)
    trips = streams.read_file_stream(spark, landing, schemas.TRIPS)
    streams.start_trip_fact_stream(trips, times, f"{base}/out", f"{base}/cp").awaitTermination()
    _land(os.path.join(folder, "taxi_trips.parquet"), landing, 5, 2)
    trips = streams.read_file_stream(spark, landing, schemas.TRIPS)
    streams.start_trip_fact_stream(trips, times, f"{base}/out", f"{base}/cp").awaitTermination()
    # A third run with nothing new adds nothing.
    streams.start_trip_fact_stream(trips, times, f"{base}/out", f"{base}/cp").awaitTermination()
    result = spark.read.schema(schemas.TRIP_FACT).parquet(f"{base}/out")
    expected = star.trips
    assert_same_rows(result, (expected.columns, [tuple(r) for r in expected.collect()]))


def test_hourly_demand_stream_counts_late_rows(spark, scratch, small):
    folder, raw, star = small
    base = os.path.join(scratch, "stream-demand")
    landing = os.path.join(base, "landing")
    # The last file arrives after a restart and holds pickups of hours already counted.
    _land(os.path.join(folder, "taxi_trips.parquet"), landing, 4, 0, 3)
    trips = streams.read_file_stream(spark, landing, schemas.TRIPS)
    streams.start_hourly_demand_stream(trips, f"{base}/out", f"{base}/cp").awaitTermination()
    _land(os.path.join(folder, "taxi_trips.parquet"), landing, 4, 3)
    trips = streams.read_file_stream(spark, landing, schemas.TRIPS)
    streams.start_hourly_demand_stream(trips, f"{base}/out", f"{base}/cp").awaitTermination()
    result = spark.read.parquet(f"{base}/out").select("pickup_hour", "PU_location_id", "trips")
    assert_same_rows(result, duckdb_rows(folder, catalog_sql.STREAM_HOURLY_DEMAND_SQL))


def test_temperature_fact_stream_keeps_hours_first_seen_after_a_restart(spark, scratch, small):
    folder, raw, star = small
    base = os.path.join(scratch, "stream-temperatures")
    locations = dim_locations(raw.zones, raw.ntas).cache()
    for first, last in ((0, 2), (2, 5)):
        _land(os.path.join(folder, "sensor_readings.parquet"), f"{base}/landing", 5, first, last)
        readings = streams.read_file_stream(spark, f"{base}/landing", schemas.READINGS)
        streams.start_temperature_fact_stream(
            readings, locations, f"{base}/out", f"{base}/cp"
        ).awaitTermination()
    result = spark.read.schema(schemas.TEMPERATURE_FACT).parquet(f"{base}/out")
    expected = star.temperatures
    assert_same_rows(result, (expected.columns, [tuple(r) for r in expected.collect()]))


def test_repeated_stream_query_resumes(spark, scratch):
    landing = os.path.join(scratch, "stream-again")
    for name in ("taxi_zones", "nta_rows", "taxi_trips", "sensor_readings"):
        table = pq.read_table(os.path.join(table_folder("sf0.001"), f"{name}.parquet"))
        os.makedirs(landing, exist_ok=True)
        pq.write_table(table, os.path.join(landing, f"{name}.parquet"))
    first = catalog.stream_temperature_fact(spark, landing)
    files, rows = sorted(first.inputFiles()), first.count()
    again = catalog.stream_temperature_fact(spark, landing)
    assert rows > 0 and again.count() == rows
    assert sorted(again.inputFiles()) == files


def test_two_stream_join_equals_batch_panel(spark, scratch, small):
    folder, raw, star = small
    base = os.path.join(scratch, "stream-join")
    trips_landing, readings_landing = f"{base}/trips", f"{base}/readings"
    _land(os.path.join(folder, "taxi_trips.parquet"), trips_landing, 3)
    locations = dim_locations(raw.zones, raw.ntas).cache()
    # All trips come before most readings, so drop-off hours are only observed after a restart.
    for first, last in ((0, 1), (1, 3)):
        _land(os.path.join(folder, "sensor_readings.parquet"), readings_landing, 3, first, last)
        streams.start_demand_temperature_stream(
            streams.read_file_stream(spark, trips_landing, schemas.TRIPS),
            streams.read_file_stream(spark, readings_landing, schemas.READINGS),
            locations,
            f"{base}/out",
            f"{base}/cp",
        ).awaitTermination()
    result = streams.read_demand_temperature(spark, f"{base}/out")
    expected = analysis.demand_temperature_panel(star.temperatures, star.trips)
    assert_same_rows(result, (expected.columns, [tuple(r) for r in expected.collect()]))


def _write_tables(folder: str, parts: int) -> None:
    """Made-up trips and readings of one zone over six hours; each table is a file, or a folder of ``parts`` files."""
    fares = {name: 1.0 for name in schemas.MONEY_COLUMNS}
    trips = [{
        "vendor_id": 1, "PU_date": f"7/1/2018 {n}:10", "DO_date": f"7/1/2018 {n}:40", "passenger_count": 1, "trip_distance": float(n),
        "ratecode_id": 1, "store_and_fwd_flag": "N", "PU_location_id": 7, "DO_location_id": 7, "payment_type": 1, **fares} for n in range(6)]
    readings = [{
        "sensor_id": "s", "air_temp": 70.0 + n, "date": "7/1/2018", "hour": n, "latitude": 1.0, "longitude": 1.0, "year": 2018,
        "install_type": "Tree", "boro_name": "North", "nta_code": "N1"} for n in range(6)]
    zones = [{"location_id": 7, "boro_name": "North", "nta_name": "Oakwood", "service_zone": "Boro"}]
    ntas = [{"sid": 1, "cells": [""] * 11 + ["North", "N1", "Oakwood"]}]
    for name, rows in (("taxi_trips", trips), ("sensor_readings", readings), ("taxi_zones", zones), ("nta_rows", ntas)):
        table = pa.Table.from_pylist(rows)
        if not parts:
            os.makedirs(folder, exist_ok=True)
            pq.write_table(table, f"{folder}/{name}.parquet")
            continue
        os.makedirs(f"{folder}/{name}.parquet")
        size = -(-len(rows) // parts)
        for part in range(parts):
            pq.write_table(table.slice(part * size, size), f"{folder}/{name}.parquet/part-{part}.parquet")


@pytest.mark.parametrize("name", [
    "stream_demand_temperature_join",
    "stream_unique_trips",
    "stream_trip_fact",
    "stream_temperature_fact",
    "stream_hourly_demand",
])
def test_streams_read_tables_in_several_files(spark, scratch, name):
    found = []
    for parts in (0, 2):
        folder = os.path.join(scratch, f"{name}-{parts}")
        _write_tables(folder, parts)
        found.append(sorted(map(tuple, getattr(catalog, name)(spark, folder).collect())))
    assert len(found[0]) == 6 and found[0] == found[1]
