"""Hand-built rows, one rule each: splitting, matching, hour keys, compat lookups, the gate.

Zone names are taken from the public taxi zone list; readings and trips are made up for the test.
"""

from __future__ import annotations

import pytest

from tripmart import schemas, settings
from tripmart.operators import analysis, diagnostics, joins
from tripmart.operators.quality import quality_gate
from tripmart.operators.staging import stage_trips
from tripmart.plans import jobs
from tripmart.plans.star import build_star
from tripmart.settings import JULY_2018, Period
from tripmart.sources.readers import RawInputs

ZONES = [
    (3, "Bronx", "Allerton/Pelham Gardens", "Boro Zone"),
    (51, "Bronx", "Co-Op City", "Boro Zone"),
    (56, "Queens", "Corona", "Boro Zone"),
    (57, "Queens", "Corona", "Boro Zone"),
    (170, "Manhattan", "Murray Hill", "Yellow Zone"),
    (171, "Queens", "Murray Hill-Queens", "Boro Zone"),
    (265, "Unknown", "NA", "N/A"),
    (264, "Unknown", None, "N/A"),
]
NTAS = [
    ("Bronx", "X1", "Allerton-Pelham Gardens"),
    ("Bronx", "X2", "Co-Op City"),
    ("Queens", "U1", "Corona"),
    ("Manhattan", "M1", "Murray Hill-Kips Bay"),
    ("Queens", "U2", "Murray Hill"),
]


def reading(temp, date, hour, code):
    return ("S1", temp, date, hour, 40.7, -73.9, 2018, "Pole Mount", "Queens", code)


READINGS = [
    reading(70.0, "7/01/2018", 0, "X1"),  # duplicate bridge rows for zone 3
    reading(80.0, "7/4/2018", 13, "U1"),  # one code, two zones
    reading(75.0, "7/31/2018", 23, "M1"),  # last hour of the period
    reading(90.0, "7/31/2019", 23, "M1"),  # wrong year
    reading(65.0, "8/01/2018", 0, "M1"),  # wrong month
    reading(None, "7/4/2018", 13, "U2"),  # NULL temperature
    reading(71.0, "7/4/2018", 13, "ZZ"),  # unknown code
    reading(72.0, "7/4/2018", 24, "U1"),  # hour 24 would alias the next day's hour 0
    reading(73.0, "2018-07-04", 13, "U1"),  # ISO date does not parse
]


def trip(pu, do, pu_loc, do_loc):
    return (2, pu, do, 1, 1.5, 1, "N", pu_loc, do_loc, 1, 7.0, 0.5, 0.5, 1.0, 0.0, 0.3, 9.3)


TRIPS = [
    (None,) * 17,  # the empty first row
    trip("7/4/2018 13:05", "7/4/2018 13:40", 56, 170),  # ordinary trip
    trip("7/31/2018 23:50", "8/1/2018 0:10", 3, 56),  # ends in the next month
    trip("7/4/2018 13:55", "7/4/2018 14:10", 56, 57),  # drop-off hour has no reading
    trip("7/4/2017 13:05", "7/4/2017 13:20", 56, 57),  # wrong year
    trip("7/1/2018 0:05", "7/1/2018 0:30", 265, 51),  # zones without a location row
    trip("2018-07-04 13:05:00", "2018-07-04 13:20:00", 56, 57),  # ISO text gives NULL
]


@pytest.fixture(scope="module")
def raw(spark):
    return RawInputs(
        trips=spark.createDataFrame(TRIPS, schemas.TRIPS),
        readings=spark.createDataFrame(READINGS, schemas.READINGS),
        zones=spark.createDataFrame(ZONES, schemas.ZONES),
        ntas=spark.createDataFrame(NTAS, schemas.NTAS),
    )


def test_locations_split_and_match_exactly(raw):
    star = build_star(raw)
    pairs = sorted((r.location_id, r.nta_code) for r in star.locations.collect())
    assert pairs == [(3, "X1"), (3, "X1"), (56, "U1"), (57, "U1"), (170, "M1"), (170, "U2")]


def test_borough_matching_drops_cross_borough_pairs(raw):
    star = build_star(raw, match_borough=True)
    pairs = sorted((r.location_id, r.nta_code) for r in star.locations.collect())
    assert pairs == [(3, "X1"), (3, "X1"), (56, "U1"), (57, "U1"), (170, "M1")]


def test_times_hold_observed_hours_only(raw):
    times = build_star(raw).times.collect()
    assert sorted((t.time_id, t.weekday) for t in times) == [
        (2018070100, 1),
        (2018070413, 4),
        (2018073123, 3),
    ]


@pytest.mark.parametrize("compat, expected", [(False, 5), (True, 7)])
def test_temperature_fact_rows(raw, compat, expected):
    assert build_star(raw, compat=compat).temperatures.count() == expected


def test_temperature_fact_default_keys(raw):
    rows = build_star(raw).temperatures.collect()
    assert sorted((r.time_id, r.location_id) for r in rows) == [
        (2018070100, 3),
        (2018070413, 56),
        (2018070413, 57),
        (2018070413, 170),
        (2018073123, 170),
    ]


def test_trip_fact_default(raw):
    rows = build_star(raw).trips.collect()
    assert sorted((r.PU_date_id, r.DO_date_id, r.PU_location_id) for r in rows) == [
        (2018070100, 2018070100, 265),
        (2018070413, 2018070413, 56),
    ]


def test_trip_fact_compat_ignores_year_and_wraps_month(raw):
    rows = build_star(raw, compat=True).trips.collect()
    assert sorted((r.PU_date_id, r.DO_date_id, r.PU_location_id) for r in rows) == [
        (2018070100, 2018070100, 265),
        (2018070413, 2018070413, 56),
        (2018070413, 2018070413, 56),
        (2018073123, 2018070100, 3),
    ]


def test_trips_over_the_month_end_are_recovered(spark, scratch, raw):
    periods = [Period.month(2018, month) for month in (6, 7)]
    for _ in range(2):  # a rerun replaces the recovered trips
        report = jobs.backfill_reconciliation(spark, raw, f"{scratch}/month-ends", periods).collect()
    assert sorted(map(tuple, report)) == [("2018-06", 0, 0, 0), ("2018-07", 2, 1, 1)]
    found = spark.read.parquet(f"{scratch}/month-ends/crossing_trips")
    assert found.columns == schemas.TRIP_FACT.fieldNames()
    assert [(r.PU_date_id, r.DO_date_id, r.PU_location_id) for r in found.collect()] == [
        (2018073123, 2018080100, 3)
    ]


def test_only_trips_between_months_are_parsed_again(spark, scratch, raw, monkeypatch):
    parsed = []
    monkeypatch.setattr(jobs, "stage_trips", lambda trips: parsed.append(trips) or stage_trips(trips))
    jobs.backfill_reconciliation(spark, raw, f"{scratch}/parsed-again", [JULY_2018]).collect()
    months = [(r.PU_date.split("/")[0], r.DO_date.split("/")[0]) for r in parsed[-1].collect()]
    assert months and all(pickup != dropoff for pickup, dropoff in months)
    assert parsed[0].count() == raw.trips.count() > len(months)


def test_weekly_elasticity_by_hand(spark):
    panel = spark.createDataFrame([
        (2018070100, 1, 70.0, 1), (2018070723, 1, 80.0, 3),  # Sunday to Saturday: 0.2 a degree, mean 2
        (2018070800, 1, 75.0, 4),  # one location-hour alone
        (2018070100, 2, 70.0, 2), (2018070101, 2, 71.0, 2), (2018070102, 2, float("inf"), 9),
        (2018070100, 3, 70.0, 0), (2018070101, 3, 71.0, 0),
    ], "time_id long, location_id int, avg_temp double, trips long")
    rows = analysis.weekly_demand_temperature_elasticity(panel).collect()
    found = {(r.location_id, r.week_start.day): (r.location_hours, r.mean_trips, r.change_per_degree) for r in rows}
    assert found == {
        (1, 1): (2, 2.0, pytest.approx(0.1)), (1, 8): (1, 4.0, None),
        (2, 1): (2, 2.0, pytest.approx(0.0)), (3, 1): (2, 0.0, None),
    }


def test_analyses_by_hand(raw):
    star = build_star(raw)
    panel = analysis.demand_temperature_panel(star.temperatures, star.trips).collect()
    assert sorted((r.time_id, r.location_id, r.avg_temp, r.trips) for r in panel) == [
        (2018070100, 3, 70.0, 0), (2018070413, 56, 80.0, 1), (2018070413, 57, 80.0, 0), (2018073123, 170, 75.0, 0),
    ]
    revenue = analysis.revenue_by_pickup_zone(star.trips).collect()
    assert sorted((r.PU_location_id, r.trips, float(r.fare), float(r.tips), float(r.total)) for r in revenue) == [
        (56, 1, 7.0, 1.0, 9.3), (265, 1, 7.0, 1.0, 9.3),
    ]
    pairs = analysis.od_trip_counts(star.trips).collect()
    assert sorted(map(tuple, pairs)) == [(56, 170, 1, 1.5), (265, 51, 1, 1.5)]
    reasons = diagnostics.trip_drop_reasons(stage_trips(raw.trips), star.times).collect()
    assert dict(map(tuple, reasons)) == {
        "kept": 2, "unparsed_time": 2, "pickup_hour_not_in_times": 1, "dropoff_hour_not_in_times": 2,
    }


def test_weekday_demand_by_hand(spark):
    times = spark.createDataFrame(
        [(2018070100, 1, 0), (2018070800, 1, 0), (2018070213, 2, 13)], "time_id long, weekday int, hour int")
    trips = spark.createDataFrame([(2018070100,), (2018070100,), (2018070800,)], "PU_date_id long")
    rows = analysis.demand_by_weekday_hour(trips, times).collect()
    assert sorted((r.weekday, r.hour, r.trips, r.days) for r in rows) == [(1, 0, 3, 2), (2, 13, 0, 1)]


def test_correlation_and_regression_by_hand(spark):
    columns = "location_id int, avg_temp double, trips long"
    # Deviations (-10, 0, 10) and (-1, 1, 0): co-moment 10, squares 200 and 2.
    line = [(1, 70.0, 1), (1, 80.0, 3), (1, 90.0, 2)]
    panel = spark.createDataFrame([*line, (2, 70.0, 4), (2, 75.0, 4), (3, 70.0, 1)], columns)
    rows = analysis.demand_temperature_correlation(panel).collect()
    assert {r.location_id: (r.location_hours, r.correlation) for r in rows} == {
        1: (3, pytest.approx(0.5)), 2: (2, None), 3: (1, None),
    }
    fit = analysis.demand_temperature_regression(spark.createDataFrame(line, columns)).first()
    assert tuple(fit) == (3, pytest.approx(-2.0), pytest.approx(0.05), pytest.approx(0.25))
    single = analysis.demand_temperature_regression(spark.createDataFrame(line[:1], columns)).first()
    assert tuple(single) == (1, None, None, None)


def test_key_integrity_by_hand(spark):
    times = spark.createDataFrame([(2018070100,)], "time_id long")
    locations = spark.createDataFrame([(3,), (3,), (56,)], "location_id int")
    trips = spark.createDataFrame([
        (2018070100, 2018070100, 3, 56), (2018070100, 2018070101, 3, 265), (2018070101, 2018070101, 264, 265),
    ], "PU_date_id long, DO_date_id long, PU_location_id int, DO_location_id int")
    temperatures = spark.createDataFrame([(2018070100, 3), (2018070102, 56)], "time_id long, location_id int")
    rows = diagnostics.star_key_integrity(times, locations, trips, temperatures).collect()
    assert dict(map(tuple, rows)) == {
        "trip_pickup_time": 1, "trip_dropoff_time": 2, "trip_pickup_location": 1, "trip_dropoff_location": 2,
        "temperature_time": 1, "temperature_location": 0,
    }


def test_lookups_too_large_to_broadcast_give_the_same_facts(spark, raw, monkeypatch):
    star = build_star(raw)
    expected = [sorted(map(str, table.collect())) for table in (star.trips, star.temperatures)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(threshold)
    monkeypatch.setattr(settings, "BROADCAST_HOURS_LIMIT", 0)
    monkeypatch.setattr(joins.broadcast_if_small, "__defaults__", (0,))
    spark.conf.set(threshold, "-1")
    try:
        star = build_star(raw)
        for table, rows in zip((star.trips, star.temperatures), expected):
            plan = table._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
            assert sorted(map(str, table.collect())) == rows
    finally:
        spark.conf.set(threshold, previous)


def test_quality_gate_fails_on_both_checks(raw):
    star = build_star(raw)
    report = {(r.check_name, r.table_name): r for r in quality_gate(star.tables(), JULY_2018).collect()}
    assert report[("hour_count", "times")].observed == 3
    assert not report[("hour_count", "times")].passed
    assert report[("no_missing", "temperatures")].observed == 1
    assert not report[("no_missing", "temperatures")].passed
    assert report[("no_missing", "trips")].passed
