"""Strict time parsing: accepted forms, rejected forms, and independence from session settings."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from tests.conftest import table_folder
from tripmart.functions.parsing import parse_date, parse_date_time
from tripmart.plans import catalog

DATE_TIMES = [
    ("7/4/2018 13:05", datetime(2018, 7, 4, 13, 5)),
    ("07/04/2018 09:05", datetime(2018, 7, 4, 9, 5)),
    ("7/4/2018 13:05:07", datetime(2018, 7, 4, 13, 5, 7)),
    ("12/31/2018 0:00", datetime(2018, 12, 31, 0, 0)),
    ("2/29/2016 1:00", datetime(2016, 2, 29, 1, 0)),
    ("3/11/2018 2:30", datetime(2018, 3, 11, 2, 30)),  # a wall-clock hour skipped in New York
    ("2018-07-04 13:05:00", None),
    ("7/4/2018 1:05:00 PM", None),
    (" 7/4/2018 13:05", None),
    ("7/4/2018  13:05", None),
    ("7/4/2018 13:05 ", None),
    ("7/32/2018 25:61", None),
    ("2/29/2018 1:00", None),
    ("7/4/2018 24:00", None),
    ("7/4/2018 13:5", None),
    ("7/4/18 13:05", None),
    ("007/4/2018 13:05", None),
    ("7/4/2018 13:05:60", None),
    ("7/4/2018 13:05:7", None),
    ("+7/4/2018 13:05", None),
    ("١/4/2018 13:05", None),
    ("n/a", None),
    ("", None),
    (None, None),
]

DATES = [
    ("7/4/2018", datetime(2018, 7, 4)),
    ("07/04/2018", datetime(2018, 7, 4)),
    ("7/01/2018", datetime(2018, 7, 1)),
    ("2018-07-04", None),
    ("7/00/2018", None),
    ("13/1/2018", None),
    ("7/4/2018 ", None),
    ("N/A", None),
    ("", None),
    (None, None),
]


def _parse(spark, rows, parser):
    df = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    return [r[0] for r in df.select(parser("text")).collect()]


def test_date_times(spark):
    assert _parse(spark, DATE_TIMES, parse_date_time) == [e for _, e in DATE_TIMES]


def test_dates(spark):
    assert _parse(spark, DATES, parse_date) == [e for _, e in DATES]


@pytest.mark.parametrize(
    "settings",
    [
        {"spark.sql.ansi.enabled": "false"},
        {"spark.sql.session.timeZone": "America/New_York"},
        {"spark.sql.legacy.timeParserPolicy": "LEGACY"},
    ],
)
def test_results_do_not_depend_on_session_settings(spark, settings):
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert _parse(spark, DATE_TIMES, parse_date_time) == [e for _, e in DATE_TIMES]
        assert _parse(spark, DATES, parse_date) == [e for _, e in DATES]
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@pytest.mark.parametrize("parser", [parse_date, parse_date_time])
def test_text_is_named_once(spark, parser):
    """Filters repeat the expression for every row, so its size is what they cost."""
    assert parser("text")._jc.toString().count("text") == 1


@pytest.mark.parametrize("name", ["trips_under_way", "demand_shifts"])
def test_filters_on_trip_times_stay_small(spark, name):
    """Spark moves filters on parsed times down to the raw text and parses it there again."""
    plan = getattr(catalog, name)(spark, table_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"PU_date#\d+", plan)) < 40


def test_days_are_not_checked_on_raw_rows(spark):
    plan = catalog.daily_demand_and_temperature(spark, table_folder("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "try_make_timestamp_ntz" in plan and "isnotnull(cast(try_make_timestamp_ntz" not in plan
