"""Invariants over generated inputs, plan shape, and independence from session settings."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import table_folder
from tripmart import schemas
from tripmart.operators.quality import check_no_missing
from tripmart.plans.star import build_star
from tripmart.sources.readers import RawInputs, read_raw_tables

ZONES = [(1, "Eastvale", "Oak Hill/Ash Park", "Core Zone"), (2, "Eastvale", "Elm Row", "N/A")]
NTAS = [("Eastvale", "E1", "Oak Hill-Elm Row"), ("Eastvale", "E2", "Ash Park")]

# Made-up time texts: valid July 2018 times, other years and months, and junk.
TIME_TEXT = st.one_of(
    st.builds(
        lambda d, h, m: f"7/{d}/2018 {h}:{m:02d}",
        st.integers(1, 31), st.integers(0, 23), st.integers(0, 59),
    ),
    st.sampled_from(["7/4/2019 1:00", "8/1/2018 0:10", "6/30/2018 23:59", "n/a", "", None]),
)
DATE_TEXT = st.one_of(
    st.builds(lambda d: f"7/{d}/2018", st.integers(1, 31)),
    st.sampled_from(["07/04/2018", "8/01/2018", "7/00/2018", "2018-07-04", None]),
)
TRIP = st.tuples(TIME_TEXT, TIME_TEXT, st.sampled_from([1, 2, 3, None]), st.sampled_from([1, 2, None]))
READING = st.tuples(
    DATE_TEXT,
    st.sampled_from([0, 5, 13, 23, 24, None]),
    st.sampled_from(["E1", "E2", "e1", None]),
    st.sampled_from([70.0, 81.5, float("nan"), None]),
)


def _raw(spark, trips, readings) -> RawInputs:
    trip_rows = [
        (1, pu, do, 1, 2.0, 1, "N", pul, dol, 1, 5.0, 0.5, 0.5, 1.0, 0.0, 0.3, 7.3)
        for pu, do, pul, dol in trips
    ]
    reading_rows = [
        ("S1", temp, date, hour, 40.0, -73.0, 2018, "Tree Mount", "Eastvale", code)
        for date, hour, code, temp in readings
    ]
    return RawInputs(
        trips=spark.createDataFrame(trip_rows, schemas.TRIPS),
        readings=spark.createDataFrame(reading_rows, schemas.READINGS),
        zones=spark.createDataFrame(ZONES, schemas.ZONES),
        ntas=spark.createDataFrame(NTAS, schemas.NTAS),
    )


def _plain(value):
    """NaN as a marker, so that equal rows compare equal."""
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sorted(df):
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(trips=st.lists(TRIP, max_size=25), readings=st.lists(READING, min_size=1, max_size=25))
def test_fact_invariants(spark, trips, readings):
    raw = _raw(spark, trips, readings)
    star = build_star(raw)
    time_ids = {r.time_id for r in star.times.collect()}
    fact = star.trips.collect()
    assert len(fact) <= len(trips)
    assert all(r.PU_date_id in time_ids and r.DO_date_id in time_ids for r in fact)
    temps = star.temperatures.collect()
    assert all(r.time_id in time_ids for r in temps)
    assert all(0 <= t % 100 <= 23 for t in time_ids)
    # The same rows whatever the partitioning of the inputs.
    spread = RawInputs(
        trips=raw.trips.repartition(3), readings=raw.readings.repartition(4),
        zones=raw.zones, ntas=raw.ntas,
    )
    again = build_star(spread)
    assert _sorted(again.trips) == _sorted(star.trips)
    assert _sorted(again.temperatures) == _sorted(star.temperatures)


@pytest.mark.parametrize("column", schemas.TRIP_FACT.fieldNames())
def test_one_missing_cell_fails_the_check(spark, column):
    row = (1, 2018070100, 2018070101, 1, 2.0, 1, 2, 1, 5.0, 0.5, 0.5, 1.0, 0.0, 0.3, 7.3)
    clean = spark.createDataFrame([row, row], schemas.TRIP_FACT)
    index = schemas.TRIP_FACT.fieldNames().index(column)
    holed = tuple(None if i == index else v for i, v in enumerate(row))
    dirty = spark.createDataFrame([row, holed], schemas.TRIP_FACT)
    result = {r.table_name: r for r in check_no_missing({"clean": clean, "dirty": dirty}).collect()}
    assert result["clean"].passed and result["clean"].observed == 0
    assert not result["dirty"].passed and result["dirty"].observed == 1


def test_facts_stream_through_broadcast_lookups(spark):
    star = build_star(read_raw_tables(spark, table_folder("sf0.001")))
    for fact in (star.trips, star.temperatures):
        fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan
        for banned in ("SortMergeJoin", "BatchEvalPython", "ArrowEvalPython", "ExistingRDD"):
            assert banned not in plan


@pytest.mark.parametrize(
    "settings_",
    [{"spark.sql.session.timeZone": "America/New_York", "spark.sql.ansi.enabled": "false"}],
)
def test_star_does_not_depend_on_session_settings(spark, settings_):
    raw = read_raw_tables(spark, table_folder("sf0.001"))
    baseline = {name: _sorted(df) for name, df in build_star(raw).tables().items()}
    previous = {key: spark.conf.get(key, None) for key in settings_}
    try:
        for key, value in settings_.items():
            spark.conf.set(key, value)
        changed = {name: _sorted(df) for name, df in build_star(raw).tables().items()}
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert changed == baseline
