"""Heat effects, trips under way and sensor upkeep on small made-up tables and by independent solutions."""

from __future__ import annotations

from datetime import datetime, timedelta
from statistics import median

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.functions.parsing import parse_date_time
from tripmart.operators import demand, heat_effects, sensors
from tripmart.settings import JULY_2018


def _key(hour: int) -> int:
    return int((JULY_2018.start + timedelta(hours=hour)).strftime("%Y%m%d%H"))


def _panel(spark, rows):
    return spark.createDataFrame(
        [(_key(hour), zone, temp, trips) for hour, zone, temp, trips in rows], "time_id long, location_id int, avg_temp double, trips long")


@pytest.fixture(scope="module")
def hourly():
    """Two zones whose pickups follow the hour of the week, and heat now and two hours ago."""
    draw = np.random.default_rng(4)
    rows = []
    for zone in (1, 2):
        temps = 75 + draw.normal(0, 5, JULY_2018.hours)
        for hour in range(2, JULY_2018.hours):
            if draw.random() < 0.9:
                usual = 100 * zone + 50 * (hour % 168)
                rows.append((hour, zone, float(temps[hour]), round(usual + 8 * temps[hour] - 3 * temps[hour - 2])))
    return rows


def test_lagged_effects_equal_a_direct_solution(spark, hourly):
    temps = {(zone, hour): temp for hour, zone, temp, _ in hourly}
    kept = [r for r in hourly if all((r[1], r[0] - lag) in temps for lag in range(4))]
    levels = sorted({(zone, hour % 168) for hour, zone, *_ in kept})
    matrix = np.zeros((len(kept), 4 + len(levels)))
    for i, (hour, zone, _, _) in enumerate(kept):
        matrix[i, :4] = [temps[zone, hour - lag] for lag in range(4)]
        matrix[i, 4 + levels.index((zone, hour % 168))] = 1
    expected = np.linalg.lstsq(matrix, np.array([r[3] for r in kept]), rcond=None)[0][:4]
    found = heat_effects.lagged_heat_effect(_panel(spark, hourly)).collect()
    assert [(r.lag_hours, r.location_hours) for r in found] == [(lag, len(kept)) for lag in range(4)]
    assert np.allclose([r.trips_per_degree for r in found], expected, atol=1e-7)
    assert abs(expected[0] - 8) < 0.1 and abs(expected[2] + 3) < 0.1


def test_lagged_effects_without_a_unique_solution(spark):
    steady = [(hour, 1, 70.0, hour % 5) for hour in range(400)]
    for rows, counted in ((steady, 397), ([], 0)):
        found = heat_effects.lagged_heat_effect(_panel(spark, rows)).collect()
        assert [tuple(r) for r in found] == [(lag, counted, None) for lag in range(4)]


def test_more_trips_in_all_like_hours_change_no_heat_effect(spark, hourly):
    raised = [(h, zone, temp, trips + (1000 if h % 168 == 30 else 0)) for h, zone, temp, trips in hourly]
    before, after = (
        {r.location_id: r for r in heat_effects.heat_effect_margin(_panel(spark, rows)).collect()} for rows in (hourly, raised))
    plain = {r.location_id: r.trips_per_degree for r in heat_effects.temperature_effect_like_hours(_panel(spark, raised)).collect()}
    for zone, row in before.items():
        assert np.allclose(list(row)[1:], list(after[zone])[1:], atol=1e-8)
        assert np.isclose(plain[zone], row.trips_per_degree) and row.standard_error > 0


def test_shares_add_up(spark, hourly):
    found = heat_effects.demand_factor_shares(_panel(spark, hourly)).collect()
    assert np.isclose(sum(r.share for r in found), 1) and sum(r.free_values for r in found) == len(hourly) - 1
    assert heat_effects.demand_factor_shares(_panel(spark, [])).collect() == []
    assert {r.share for r in heat_effects.demand_factor_shares(_panel(spark, [(5, 1, 70.0, 2), (6, 1, 71.0, 2)])).collect()} == {None}


def test_trips_under_way_by_hand(spark):
    at = datetime(2018, 7, 3)
    trips = [
        (at + timedelta(minutes=10), at + timedelta(minutes=40), 7),
        (at + timedelta(minutes=40), at + timedelta(minutes=60), 7),  # begins when the first ends, ends on the hour
        (at + timedelta(minutes=55), at + timedelta(hours=3, minutes=5), 7),  # through two quiet hours
        (datetime(2009, 1, 1), JULY_2018.start + timedelta(minutes=30), None),  # from long before the period
        (JULY_2018.end - timedelta(seconds=30), datetime(2018, 9, 1), None),
        (at, at, 7), (at, at - timedelta(hours=1), 7), (None, at, 7), (datetime(2018, 6, 1), datetime(2018, 7, 1), 7),
    ]
    staged = spark.createDataFrame(trips, "PU_date timestamp_ntz, DO_date timestamp_ntz, PU_location_id int")
    assert {tuple(r) for r in demand.trips_under_way(staged).collect()} == {
        (at, 7, 3, 2, 55.0), (at + timedelta(hours=1), 7, 1, 1, 60.0), (at + timedelta(hours=2), 7, 1, 1, 60.0),
        (at + timedelta(hours=3), 7, 1, 1, 5.0), (JULY_2018.start, None, 1, 1, 30.0), (JULY_2018.end - timedelta(hours=1), None, 1, 1, 0.5)}


def test_a_planted_shift_is_found_at_its_hour(spark):
    change, trips = 400, []
    for hour in range(JULY_2018.hours):
        trips += [(JULY_2018.start + timedelta(hours=hour, minutes=m), 5) for m in range(9 if hour >= change else 3)]
    trips += [(JULY_2018.start, 6), (None, 5)]
    found = {r.PU_location_id: r for r in demand.demand_shifts(spark.createDataFrame(trips, "PU_date timestamp_ntz, PU_location_id int")).collect()}
    assert found[5].shift_hour == JULY_2018.start + timedelta(hours=change)
    assert found[5].level_before < 1 < found[5].level_after
    assert found[6].strength > 0


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from("ab"), st.integers(0, 9) | st.floats(0, 1000)), min_size=1, max_size=300))
def test_exact_medians(spark, rows):
    found = sensors.exact_medians(spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double"), "g", "v")
    assert {r.g: r.median for r in found.collect()} == {g: median(float(v) for h, v in rows if h == g) for g in {g for g, _ in rows}}


def test_medians_of_many_values(spark):
    values = spark.range(200_001).selectExpr("'a' AS g", "CAST(id * id % 7919 AS DOUBLE) AS v")
    assert sensors.exact_medians(values, "g", "v").first().median == median(float(i * i % 7919) for i in range(200_001))


def _readings(spark, rows):
    return spark.createDataFrame(
        [(sensor, temp, JULY_2018.start + timedelta(days=hour // 24), hour % 24, boro) for sensor, hour, temp, boro in rows],
        "sensor_id string, air_temp double, date timestamp_ntz, hour int, boro_name string")


def test_planted_faults_are_found(spark):
    rows = [(f"s{n}", hour, 70 + 10 * np.sin(hour / 4) + n / 10, "Up" if n % 2 else "UP") for n in range(9) for hour in range(200)]
    rows += [("hot", hour, 95 + 10 * np.sin(hour / 4), "up") for hour in range(200)]
    rows += [("stuck", hour, 70.0, "up") for hour in range(200)] + [("alone", 5, 70.0, "down")]
    found = {r.sensor_id: r for r in sensors.faulty_sensors(_readings(spark, [(s, h, float(t), b) for s, h, t, b in rows])).collect()}
    assert {s for s, r in found.items() if r.faulty} == {"hot", "stuck"} and "alone" not in found
    assert {r.boro_name for r in found.values()} == {"UP"}


def test_gaps_are_filled_and_marked(spark):
    rows = [("a", 22, 60.0, None), ("a", 22, 62.0, None), ("a", 26, 65.0, None), ("a", 31, 50.0, None), ("a", 30, float("nan"), None), ("b", 3, 1.0, None)]
    found = {(r.sensor_id, (r.hour - JULY_2018.start) // timedelta(hours=1)): (r.air_temp, r.source)
             for r in sensors.fill_sensor_gaps(_readings(spark, rows)).collect()}
    assert found == {
        ("a", 22): (61.0, "measured"), ("a", 23): (62.0, "filled"), ("a", 24): (63.0, "filled"), ("a", 25): (64.0, "filled"),
        ("a", 26): (65.0, "measured"), **{("a", h): (None, "open") for h in range(27, 31)}, ("a", 31): (50.0, "measured"), ("b", 3): (1.0, "measured")}


def test_demand_shifts_reads_and_parses_trips_once(spark, tmp_path):
    trips = [("07/02/2018 10:15", 1), ("07/09/2018 10:15", 1), ("not a time", 1), ("07/02/2018 10:15", None)]
    spark.createDataFrame(trips, "PU_date string, PU_location_id int").write.parquet(f"{tmp_path}/trips")
    read = spark.read.parquet(f"{tmp_path}/trips").withColumn("PU_date", parse_date_time("PU_date"))
    shifts = demand.demand_shifts(read)
    assert [r.PU_location_id for r in shifts.collect()] == [1]
    plan = shifts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
    assert plan.count("regexp_replace") == 1
