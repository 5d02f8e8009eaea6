"""Every query with an exact definition matches its DuckDB statement on the given tables."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import table_folder
from tripmart.plans import catalog, catalog_sql

# Queries that only read: checked on the 60,000-trip tables and on the odd tables.
READ_QUERIES = {
    "scan_taxi_zones": catalog_sql.SCAN_TAXI_ZONES_SQL,
    "scan_sensor_readings": catalog_sql.SCAN_SENSOR_READINGS_SQL,
    "scan_taxi_trips": catalog_sql.SCAN_TAXI_TRIPS_SQL,
    "scan_nta_rows": catalog_sql.SCAN_NTA_ROWS_SQL,
    "stage_trips": catalog_sql.STAGE_TRIPS_SQL,
    "stage_readings": catalog_sql.STAGE_READINGS_SQL,
    "split_zone_names": catalog_sql.SPLIT_ZONE_NAMES_SQL,
    "split_nta_names": catalog_sql.SPLIT_NTA_NAMES_SQL,
    "filter_period": catalog_sql.FILTER_PERIOD_SQL,
    "dim_times": catalog_sql.DIM_TIMES_SQL,
    "dim_locations": catalog_sql.DIM_LOCATIONS_SQL,
    "dim_locations_by_borough": catalog_sql.DIM_LOCATIONS_BY_BOROUGH_SQL,
    "fact_trips": catalog_sql.FACT_TRIPS_SQL,
    "fact_trips_compat": catalog_sql.FACT_TRIPS_COMPAT_SQL,
    "fact_temperatures": catalog_sql.FACT_TEMPERATURES_SQL,
    "fact_temperatures_compat": catalog_sql.FACT_TEMPERATURES_COMPAT_SQL,
    "hourly_trip_counts": catalog_sql.HOURLY_TRIP_COUNTS_SQL,
    "avg_temp_per_location_hour": catalog_sql.AVG_TEMP_PER_LOCATION_HOUR_SQL,
    "demand_temperature_panel": catalog_sql.DEMAND_TEMPERATURE_PANEL_SQL,
    "demand_by_temperature_band": catalog_sql.DEMAND_BY_TEMPERATURE_BAND_SQL,
    "demand_by_temperature_band_borough": catalog_sql.DEMAND_BY_TEMPERATURE_BAND_BOROUGH_SQL,
    "demand_temperature_correlation": catalog_sql.DEMAND_TEMPERATURE_CORRELATION_SQL,
    "demand_temperature_regression": catalog_sql.DEMAND_TEMPERATURE_REGRESSION_SQL,
    "demand_by_weekday_hour": catalog_sql.DEMAND_BY_WEEKDAY_HOUR_SQL,
    "demand_lift_in_hot_hours": catalog_sql.DEMAND_LIFT_IN_HOT_HOURS_SQL,
    "weekly_demand_temperature_elasticity": catalog_sql.WEEKLY_DEMAND_TEMPERATURE_ELASTICITY_SQL,
    "backfill_reconciliation": catalog_sql.BACKFILL_RECONCILIATION_SQL,
    "daily_demand_and_temperature": catalog_sql.DAILY_DEMAND_AND_TEMPERATURE_SQL,
    "revenue_by_pickup_zone": catalog_sql.REVENUE_BY_PICKUP_ZONE_SQL,
    "od_trip_counts": catalog_sql.OD_TRIP_COUNTS_SQL,
    "top_pickup_zones": catalog_sql.TOP_PICKUP_ZONES_SQL,
    "temperature_by_borough_hour": catalog_sql.TEMPERATURE_BY_BOROUGH_HOUR_SQL,
    "sensor_hour_coverage": catalog_sql.SENSOR_HOUR_COVERAGE_SQL,
    "trip_drop_reasons": catalog_sql.TRIP_DROP_REASONS_SQL,
    "reading_drop_reasons": catalog_sql.READING_DROP_REASONS_SQL,
    "hours_without_readings": catalog_sql.HOURS_WITHOUT_READINGS_SQL,
    "unmatched_zones": catalog_sql.UNMATCHED_ZONES_SQL,
    "unmatched_nta_codes": catalog_sql.UNMATCHED_NTA_CODES_SQL,
    "zone_name_match_gain": catalog_sql.ZONE_NAME_MATCH_GAIN_SQL,
    "duplicate_location_ids": catalog_sql.DUPLICATE_LOCATION_IDS_SQL,
    "star_key_integrity": catalog_sql.STAR_KEY_INTEGRITY_SQL,
    "trips_unknown_locations": catalog_sql.TRIPS_UNKNOWN_LOCATIONS_SQL,
    "repeated_raw_rows": catalog_sql.REPEATED_RAW_ROWS_SQL,
    "star_row_counts": catalog_sql.STAR_ROW_COUNTS_SQL,
    "missing_profile": catalog_sql.MISSING_PROFILE_SQL,
    "check_row_count": catalog_sql.CHECK_ROW_COUNT_SQL,
    "check_no_missing": catalog_sql.CHECK_NO_MISSING_SQL,
    "quality_gate": catalog_sql.QUALITY_GATE_SQL,
    "preview_rows": catalog_sql.PREVIEW_ROWS_SQL,
    "sql_over_star": catalog_sql.SQL_OVER_STAR_SQL,
    "temperature_effect_like_hours": catalog_sql.TEMPERATURE_EFFECT_LIKE_HOURS_SQL,
    "heat_effect_margin": catalog_sql.HEAT_EFFECT_MARGIN_SQL,
    "demand_factor_shares": catalog_sql.DEMAND_FACTOR_SHARES_SQL,
    "complete_demand_panel": catalog_sql.COMPLETE_DEMAND_PANEL_SQL,
    "trips_under_way": catalog_sql.TRIPS_UNDER_WAY_SQL,
    "demand_shifts": catalog_sql.DEMAND_SHIFTS_SQL,
    "faulty_sensors": catalog_sql.FAULTY_SENSORS_SQL,
    "fill_sensor_gaps": catalog_sql.FILL_SENSOR_GAPS_SQL,
}

# Queries that write folders or run streams: checked on the smallest tables.
WRITE_QUERIES = {
    "unparsed_trip_rows": catalog_sql.UNPARSED_TRIP_ROWS_SQL,
    "sink_times": catalog_sql.SINK_TIMES_SQL,
    "sink_locations": catalog_sql.SINK_LOCATIONS_SQL,
    "sink_trips": catalog_sql.SINK_TRIPS_SQL,
    "sink_temperatures": catalog_sql.SINK_TEMPERATURES_SQL,
    "sink_trips_by_pickup_zone": catalog_sql.SINK_TRIPS_BY_PICKUP_ZONE_SQL,
    "trips_for_pickup_zone": catalog_sql.TRIPS_FOR_PICKUP_ZONE_SQL,
    "build_star_schema": catalog_sql.BUILD_STAR_SCHEMA_SQL,
    "restart_star_build": catalog_sql.RESTART_STAR_BUILD_SQL,
    "build_star_compat": catalog_sql.BUILD_STAR_COMPAT_SQL,
    "backfill_periods": catalog_sql.BACKFILL_PERIODS_SQL,
    "daily_star_update": catalog_sql.DAILY_STAR_UPDATE_SQL,
    "build_clean_star": catalog_sql.BUILD_CLEAN_STAR_SQL,
    "stream_trip_fact": catalog_sql.STREAM_TRIP_FACT_SQL,
    "stream_temperature_fact": catalog_sql.STREAM_TEMPERATURE_FACT_SQL,
    "stream_hourly_demand": catalog_sql.STREAM_HOURLY_DEMAND_SQL,
    "stream_demand_temperature_join": catalog_sql.STREAM_DEMAND_TEMPERATURE_JOIN_SQL,
}


def _odd_folder() -> str:
    return os.path.join(os.path.dirname(table_folder("sf0.01")), "odd")


@pytest.mark.parametrize("name", sorted(READ_QUERIES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_query_matches_sql(spark, name, scale):
    folder = _odd_folder() if scale == "odd" else table_folder(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is absent")
    result = getattr(catalog, name)(spark, folder)
    assert_same_rows(result, duckdb_rows(folder, READ_QUERIES[name]))


@pytest.mark.parametrize("name", sorted(WRITE_QUERIES))
def test_write_query_matches_sql(spark, name):
    folder = table_folder("sf0.001")
    result = getattr(catalog, name)(spark, folder)
    assert_same_rows(result, duckdb_rows(folder, WRITE_QUERIES[name]))
