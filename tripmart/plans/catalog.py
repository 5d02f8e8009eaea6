"""Ready-made queries over a folder holding the four raw tables as Parquet.

Each function takes a ``SparkSession`` and the folder that holds ``taxi_trips``,
``sensor_readings``, ``taxi_zones`` and ``nta_rows``, and returns a DataFrame. All of them use
the default mode and July 2018 unless their name says otherwise. Queries that write (sinks,
whole builds, streams) put their output under the session's shared folder
(``spark.checkpoint.dir``), in a sub-folder per query and input folder.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators import (
    analysis,
    approximate,
    demand,
    diagnostics,
    dimensions,
    heat_effects,
    modeling,
    quality,
    sensors,
    staging,
)
from tripmart.operators.facts import keyed_readings
from tripmart.plans import clean, daily, jobs, star
from tripmart.plans.sinks import (
    input_version,
    is_committed,
    read_star_partition,
    read_star_table,
    read_typed,
    write_partitioned,
    write_star_table,
)
from tripmart.settings import JULY_2018, Period, run_folder, work_folder
from tripmart.sources import readers
from tripmart.streaming import jobs as streams
from tripmart.streaming import unique

# The SQL question answered over the published star: trips per pickup weekday.
WEEKDAY_TRIPS_SQL = """
SELECT t.weekday, count(*) AS trips
FROM trips f JOIN times t ON f.PU_date_id = t.time_id
GROUP BY t.weekday
"""


def _raw(spark: SparkSession, data_dir: str) -> readers.RawInputs:
    return readers.read_raw_tables(spark, data_dir)


def _star(spark: SparkSession, data_dir: str, compat: bool = False) -> star.PlannedStar:
    return star.build_star(_raw(spark, data_dir), JULY_2018, compat=compat)


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    built = _star(spark, data_dir)
    return analysis.demand_temperature_panel(built.temperatures, built.trips)


def _period_readings(spark: SparkSession, data_dir: str, period: Period = JULY_2018) -> DataFrame:
    staged = staging.stage_readings(_raw(spark, data_dir).readings)
    return staging.filter_period(staged, period).where(staging.valid_hour("hour"))


# --- scans and staging -------------------------------------------------------------------


def scan_taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).zones


def scan_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).readings


def scan_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _raw(spark, data_dir).trips


def scan_nta_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.scan_nta_rows(readers.read_nta_rows(spark, f"{data_dir.rstrip('/')}/nta_rows.parquet"))


def stage_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_trips(_raw(spark, data_dir).trips)


def stage_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_readings(_raw(spark, data_dir).readings)


def split_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.split_zone_names(_raw(spark, data_dir).zones)


def split_nta_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.split_nta_names(_raw(spark, data_dir).ntas)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.filter_period(staging.stage_readings(_raw(spark, data_dir).readings), JULY_2018)


def unparsed_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw trips whose times do not parse, and read the quarantine back."""
    folder = work_folder(spark, "unparsed_trip_rows", data_dir)
    diagnostics.unparsed_trip_rows(_raw(spark, data_dir).trips).write.mode("overwrite").parquet(
        folder
    )
    return spark.read.parquet(folder)


# --- dimensions and facts ----------------------------------------------------------------


def dim_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.dim_times(staging.stage_readings(_raw(spark, data_dir).readings), JULY_2018)


def dim_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return dimensions.dim_locations(raw.zones, raw.ntas)


def dim_locations_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return dimensions.dim_locations(raw.zones, raw.ntas, match_borough=True)


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).trips


def fact_trips_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, compat=True).trips


def fact_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir).temperatures


def fact_temperatures_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _star(spark, data_dir, compat=True).temperatures


# --- demand and temperature ---------------------------------------------------------------


def hourly_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.hourly_trip_counts(_star(spark, data_dir).trips)


def avg_temp_per_location_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.avg_temp_per_location_hour(_star(spark, data_dir).temperatures)


def demand_temperature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _panel(spark, data_dir)


def demand_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.demand_by_temperature_band(_panel(spark, data_dir))


def demand_by_temperature_band_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.demand_by_temperature_band_borough(
        _panel(spark, data_dir), _raw(spark, data_dir).zones
    )


def demand_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.demand_temperature_correlation(_panel(spark, data_dir))


def demand_temperature_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.demand_temperature_regression(_panel(spark, data_dir))


def weekly_demand_temperature_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.weekly_demand_temperature_elasticity(_panel(spark, data_dir))


def demand_lift_in_hot_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, pickups per location-hour in hours of 85 degrees or more versus the others."""
    return analysis.demand_lift_in_hot_hours(_panel(spark, data_dir), 85.0)


def demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    built = _star(spark, data_dir)
    return analysis.demand_by_weekday_hour(built.trips, built.times)


def daily_demand_and_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    built = _star(spark, data_dir)
    return analysis.daily_demand_and_temperature(built.times, built.trips, built.temperatures)


def revenue_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.revenue_by_pickup_zone(_star(spark, data_dir).trips)


def od_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.od_trip_counts(_star(spark, data_dir).trips)


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return analysis.top_pickup_zones(star.build_star(raw).trips, raw.zones)


def temperature_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    readings = staging.stage_readings(raw.readings)
    times = dimensions.dim_times(readings, JULY_2018)
    return analysis.temperature_by_borough_hour(keyed_readings(readings, times, JULY_2018))


def sensor_hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.sensor_hour_coverage(_period_readings(spark, data_dir), JULY_2018)


def approx_temp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_temp_quantiles(_star(spark, data_dir).temperatures)


def approx_trip_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_trip_distance_quantiles(_star(spark, data_dir).trips)


def approx_distinct_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_sensors(_period_readings(spark, data_dir))


def demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the demand model; the panel is written once and every training pass reads that."""
    path = run_folder(spark, "demand_forecast_model") + "/panel"
    _panel(spark, data_dir).write.parquet(path)
    return modeling.demand_forecast_model(spark, spark.read.parquet(path), JULY_2018)


# --- accounting and integrity -------------------------------------------------------------


def trip_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    times = dimensions.dim_times(staging.stage_readings(raw.readings), JULY_2018)
    return diagnostics.trip_drop_reasons(staging.stage_trips(raw.trips), times, JULY_2018)


def reading_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    locations = dimensions.dim_locations(raw.zones, raw.ntas)
    return diagnostics.reading_drop_reasons(staging.stage_readings(raw.readings), locations, JULY_2018)


def hours_without_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    times = dimensions.dim_times(staging.stage_readings(_raw(spark, data_dir).readings), JULY_2018)
    return dimensions.hours_without_readings(spark, times, JULY_2018)


def unmatched_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return diagnostics.unmatched_zones(raw.zones, dimensions.dim_locations(raw.zones, raw.ntas))


def unmatched_nta_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return diagnostics.unmatched_nta_codes(raw.ntas, dimensions.dim_locations(raw.zones, raw.ntas))


def zone_name_match_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return diagnostics.zone_name_match_gain(
        raw.zones, raw.ntas, dimensions.dim_locations(raw.zones, raw.ntas)
    )


def duplicate_location_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return diagnostics.duplicate_location_ids(dimensions.dim_locations(raw.zones, raw.ntas))


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    built = _star(spark, data_dir)
    return diagnostics.star_key_integrity(built.times, built.locations, built.trips, built.temperatures)


def trips_unknown_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    built = _star(spark, data_dir)
    return diagnostics.trips_unknown_locations(built.trips, built.locations)


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    return diagnostics.repeated_rows("taxi_trips", raw.trips).unionByName(
        diagnostics.repeated_rows("sensor_readings", raw.readings)
    )


def star_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    built = star.build_star(raw)
    staged = staging.stage_trips(raw.trips)
    relations = {
        "zones_raw": raw.zones,
        "zones_split": staging.split_zone_names(raw.zones),
        "ntas_raw": raw.ntas,
        "ntas_split": staging.split_nta_names(raw.ntas),
        "readings_raw": raw.readings,
        "times": built.times,
        "locations": built.locations,
        "trips": built.trips,
        "temperatures": built.temperatures,
    }
    # Raw and unparsed trips are counted in one pass over the trips.
    trip_counts = staged.agg(
        F.count(F.lit(1)).alias("trips_raw"),
        F.count_if(F.col("PU_date").isNull() | F.col("DO_date").isNull()).alias("trips_unparsed"),
    ).unpivot(ids=[], values=["trips_raw", "trips_unparsed"], variableColumnName="relation",
              valueColumnName="row_count")
    return quality.count_rows(spark, relations).unionByName(trip_counts)


# --- quality ------------------------------------------------------------------------------


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_profile(_star(spark, data_dir).tables())


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_row_count(dim_times(spark, data_dir), JULY_2018)


def check_no_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_no_missing(_star(spark, data_dir).tables())


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_gate(_star(spark, data_dir).tables(), JULY_2018)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.preview_rows(_star(spark, data_dir).trips, 5)


def sql_over_star(spark: SparkSession, data_dir: str) -> DataFrame:
    star.publish_views(spark, _star(spark, data_dir))
    return spark.sql(WEEKDAY_TRIPS_SQL)


# --- heat effects, whole grids and sensor upkeep -------------------------------------------


def temperature_effect_like_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_effects.temperature_effect_like_hours(_panel(spark, data_dir))


def heat_effect_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_effects.heat_effect_margin(_panel(spark, data_dir))


def lagged_heat_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_effects.lagged_heat_effect(_panel(spark, data_dir))


def demand_factor_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_effects.demand_factor_shares(_panel(spark, data_dir))


def complete_demand_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    built = _star(spark, data_dir)
    readings = keyed_readings(staging.stage_readings(built.raw.readings), built.times, JULY_2018)
    panel = analysis.demand_temperature_panel(built.temperatures, built.trips)
    return demand.complete_demand_panel(built.raw.zones, built.times, panel, built.trips, readings)


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.trips_under_way(stage_trips(spark, data_dir))


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.demand_shifts(stage_trips(spark, data_dir))


def faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.faulty_sensors(stage_readings(spark, data_dir))


def fill_sensor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.fill_sensor_gaps(stage_readings(spark, data_dir))


# --- sinks and whole jobs -----------------------------------------------------------------


def _sink(spark: SparkSession, data_dir: str, job: str, name: str, table: DataFrame) -> DataFrame:
    root = work_folder(spark, job, data_dir)
    write_star_table(table, root, name)
    return read_star_table(spark, root, name)


def sink_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sink(spark, data_dir, "sink_times", "times", dim_times(spark, data_dir))


def sink_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sink(spark, data_dir, "sink_locations", "locations", dim_locations(spark, data_dir))


def sink_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sink(spark, data_dir, "sink_trips", "trips", fact_trips(spark, data_dir))


def sink_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sink(
        spark, data_dir, "sink_temperatures", "temperatures", fact_temperatures(spark, data_dir)
    )


def sink_trips_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip fact partitioned by pickup zone only, rows ordered by drop-off zone in each file."""
    path = work_folder(spark, "sink_trips_by_pickup_zone", data_dir) + "/trips"
    write_partitioned(
        fact_trips(spark, data_dir), path, ("PU_location_id",), sort_within=("DO_location_id",)
    )
    return read_typed(spark, path, schemas.TRIP_FACT)


def trips_for_pickup_zone(spark: SparkSession, data_dir: str, zone: int = 87) -> DataFrame:
    """Rows of one pickup zone from the written trip fact; only that zone's folder is read.

    The fact is written once for each state of the input files, so changed inputs are never missed.
    """
    version = input_version(spark, f"{data_dir.rstrip('/')}/taxi_trips.parquet", f"{data_dir.rstrip('/')}/sensor_readings.parquet")
    path = work_folder(spark, "trips_for_pickup_zone", data_dir, version)
    if not is_committed(spark, f"{path}/trips"):
        write_partitioned(fact_trips(spark, data_dir), f"{path}/trips", ("PU_location_id",))
    return read_star_partition(spark, path, "trips", zone)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_folder(spark, "build_star_schema", data_dir)
    return jobs.run_star_build(spark, _raw(spark, data_dir), root, JULY_2018, fail_on_gate=False)


def build_star_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_folder(spark, "build_star_compat", data_dir)
    return jobs.run_star_build(
        spark, _raw(spark, data_dir), root, JULY_2018, compat=True, fail_on_gate=False
    )


def restart_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_folder(spark, "restart_star_build", data_dir)
    return jobs.restart_star_build(spark, _raw(spark, data_dir), root, JULY_2018, fail_on_gate=False)


def daily_star_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of July 2018 added to one star; running it again replaces each day."""
    root = work_folder(spark, "daily_star_update", data_dir)
    days = [(JULY_2018.start + timedelta(days=n)).date() for n in range(JULY_2018.hours // 24)]
    return daily.load_days(spark, _raw(spark, data_dir), root, days)


def build_clean_star(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_folder(spark, "build_clean_star", data_dir)
    return clean.build_clean_star(spark, _raw(spark, data_dir), root, fail_on_missing_hours=False)


def backfill_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_folder(spark, "backfill_periods", data_dir)
    periods = [Period.month(2018, 6), Period.month(2018, 7), Period.month(2018, 8)]
    return jobs.backfill_periods(spark, _raw(spark, data_dir), root, periods)


def backfill_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_folder(spark, "backfill_reconciliation", data_dir)
    periods = [Period.month(2018, 6), Period.month(2018, 7), Period.month(2018, 8)]
    return jobs.backfill_reconciliation(spark, _raw(spark, data_dir), root, periods)


# --- streams ------------------------------------------------------------------------------


def _kept_lookup(spark: SparkSession, folder: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The lookup that a stream's first run wrote below ``folder``; later runs keep using it."""
    if not is_committed(spark, f"{folder}/{name}"):
        write_star_table(build(), folder, name)
    return read_star_table(spark, folder, name)


def stream_trip_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "stream_trip_fact", data_dir)
    times = _kept_lookup(spark, folder, "times", lambda: dim_times(spark, data_dir))
    trips = streams.read_table_stream(spark, data_dir, "taxi_trips", schemas.TRIPS)
    streams.start_trip_fact_stream(
        trips, times, f"{folder}/out", f"{folder}/checkpoint"
    ).awaitTermination()
    return read_typed(spark, f"{folder}/out", schemas.TRIP_FACT)


def stream_temperature_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "stream_temperature_fact", data_dir)
    locations = _kept_lookup(spark, folder, "locations", lambda: dim_locations(spark, data_dir))
    readings = streams.read_table_stream(spark, data_dir, "sensor_readings", schemas.READINGS)
    streams.start_temperature_fact_stream(
        readings, locations, f"{folder}/out", f"{folder}/checkpoint"
    ).awaitTermination()
    return read_typed(spark, f"{folder}/out", schemas.TEMPERATURE_FACT)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "stream_hourly_demand", data_dir)
    trips = streams.read_table_stream(spark, data_dir, "taxi_trips", schemas.TRIPS)
    streams.start_hourly_demand_stream(
        trips, f"{folder}/out", f"{folder}/checkpoint"
    ).awaitTermination()
    return spark.read.parquet(f"{folder}/out").select("pickup_hour", "PU_location_id", "trips")


def stream_demand_temperature_join(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "stream_demand_temperature_join", data_dir)
    locations = _kept_lookup(spark, folder, "locations", lambda: dim_locations(spark, data_dir))
    trips = streams.read_table_stream(spark, data_dir, "taxi_trips", schemas.TRIPS)
    readings = streams.read_table_stream(spark, data_dir, "sensor_readings", schemas.READINGS)
    streams.start_demand_temperature_stream(
        trips, readings, locations, f"{folder}/out", f"{folder}/checkpoint"
    ).awaitTermination()
    return streams.read_demand_temperature(spark, f"{folder}/out")


def stream_unique_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = work_folder(spark, "stream_unique_trips", data_dir)
    trips = streams.read_table_stream(spark, data_dir, "taxi_trips", schemas.TRIPS)
    unique.start_unique_trips_stream(trips, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    return unique.read_unique_trips(spark, f"{folder}/out")
