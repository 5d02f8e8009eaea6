"""DuckDB SQL stating the results of the catalog's queries, for testing them.

Each constant is one self-contained DuckDB statement over the raw tables registered as views
named ``taxi_trips``, ``sensor_readings``, ``taxi_zones`` and ``nta_rows``. The SQL is written
from the queries' definitions, independently of the Spark code: time text is validated field by
field rather than by a timestamp constructor, keys are compared with IN-lists rather than
joins, and so on. Period: July 2018. Queries whose results are approximate or learned have no
constant here; they are tested against exact computations and held-out data instead.
"""

from __future__ import annotations

from tripmart.schemas import LOCATIONS, MONEY_COLUMNS, TEMPERATURE_FACT, TIMES, TRIP_FACT

_DATE_TIME = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?"
_DATE = r"\d{1,2}/\d{1,2}/\d{4}"
_MONEY = ", ".join(MONEY_COLUMNS)
_START, _END = "TIMESTAMP '2018-07-01 00:00:00'", "TIMESTAMP '2018-08-01 00:00:00'"
_HOURS_IN_PERIOD = 744


def _numbers(p: str) -> str:
    return f"""
    CAST({p}_parts[1] AS INTEGER) AS {p}_mo, CAST({p}_parts[2] AS INTEGER) AS {p}_d,
    CAST({p}_parts[3] AS INTEGER) AS {p}_y, CAST({p}_parts[4] AS INTEGER) AS {p}_h,
    CAST({p}_parts[5] AS INTEGER) AS {p}_mi, COALESCE(CAST({p}_parts[6] AS INTEGER), 0) AS {p}_s"""


def _stamp(p: str) -> str:
    return f"""CASE WHEN {p}_parts IS NOT NULL AND {p}_mo BETWEEN 1 AND 12 THEN
      CASE WHEN {p}_d BETWEEN 1 AND day(last_day(make_date({p}_y, {p}_mo, 1)))
                AND {p}_h <= 23 AND {p}_mi <= 59 AND {p}_s <= 59
           THEN make_timestamp({p}_y, {p}_mo, {p}_d, {p}_h, {p}_mi, {p}_s) END END"""


def _key(ts: str) -> str:
    return f"(year({ts}) * 1000000 + month({ts}) * 10000 + day({ts}) * 100 + hour({ts}))"


_BASE = f"""
raw_trips AS (
  SELECT vendor_id, PU_date, DO_date, passenger_count, trip_distance, ratecode_id,
         store_and_fwd_flag, TRY_CAST(PU_location_id AS INTEGER) AS PU_location_id,
         TRY_CAST(DO_location_id AS INTEGER) AS DO_location_id, payment_type, {_MONEY}
  FROM taxi_trips),
trip_parts AS (
  SELECT *,
    CASE WHEN regexp_full_match(PU_date, '{_DATE_TIME}') THEN string_split_regex(PU_date, '[/ :]') END AS pu_parts,
    CASE WHEN regexp_full_match(DO_date, '{_DATE_TIME}') THEN string_split_regex(DO_date, '[/ :]') END AS do_parts
  FROM raw_trips),
trip_numbers AS (SELECT *, {_numbers("pu")}, {_numbers("do")} FROM trip_parts),
trip_times AS (SELECT *, {_stamp("pu")} AS pu_ts, {_stamp("do")} AS do_ts FROM trip_numbers),
staged_trips AS (
  SELECT vendor_id, pu_ts AS PU_date, do_ts AS DO_date, passenger_count, trip_distance,
         ratecode_id, store_and_fwd_flag, PU_location_id, DO_location_id, payment_type, {_MONEY},
         CAST(month(pu_ts) AS INTEGER) AS month, CAST(day(pu_ts) AS INTEGER) AS PU_day,
         CAST(day(do_ts) AS INTEGER) AS DO_day, CAST(hour(pu_ts) AS INTEGER) AS PU_hour,
         CAST(hour(do_ts) AS INTEGER) AS DO_hour
  FROM trip_times),
reading_parts AS (
  SELECT *, CASE WHEN regexp_full_match(date, '{_DATE}') THEN string_split(date, '/') END AS r_parts
  FROM sensor_readings),
reading_numbers AS (
  SELECT *, CAST(r_parts[1] AS INTEGER) AS r_mo, CAST(r_parts[2] AS INTEGER) AS r_d,
         CAST(r_parts[3] AS INTEGER) AS r_y
  FROM reading_parts),
reading_dates AS (
  SELECT *, CASE WHEN r_parts IS NOT NULL AND r_mo BETWEEN 1 AND 12 THEN
      CASE WHEN r_d BETWEEN 1 AND day(last_day(make_date(r_y, r_mo, 1)))
           THEN make_timestamp(r_y, r_mo, r_d, 0, 0, 0) END END AS r_date
  FROM reading_numbers),
staged_readings AS (
  SELECT sensor_id, air_temp, r_date AS date, hour, latitude, longitude, year, install_type,
         boro_name, nta_code, CAST(month(r_date) AS INTEGER) AS month,
         CAST(day(r_date) AS INTEGER) AS day
  FROM reading_dates),
period_readings AS (
  SELECT * FROM staged_readings WHERE date >= {_START} AND date < {_END}),
times AS (
  SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day, CAST(dayofweek(date) + 1 AS INTEGER) AS weekday,
         hour, CAST({_key("date")} + hour AS BIGINT) AS time_id
  FROM period_readings WHERE hour BETWEEN 0 AND 23),
zones AS (
  SELECT TRY_CAST(location_id AS INTEGER) AS location_id, boro_name, nta_name, service_zone
  FROM taxi_zones),
ntas AS (SELECT cells[12] AS boro_name, cells[13] AS nta_code, cells[14] AS nta_name FROM nta_rows),
zones_split AS (
  SELECT location_id, boro_name, unnest(string_split(nta_name, '/')) AS nta_name, service_zone
  FROM zones),
ntas_split AS (
  SELECT boro_name, nta_code, unnest(string_split(nta_name, '-')) AS nta_name FROM ntas),
locations AS (
  SELECT z.location_id, z.boro_name, n.nta_code, z.nta_name, z.service_zone
  FROM zones_split z JOIN ntas_split n ON z.nta_name = n.nta_name),
trip_keys AS (
  SELECT *, CAST({_key("PU_date")} AS BIGINT) AS pu_key, CAST({_key("DO_date")} AS BIGINT) AS do_key
  FROM staged_trips),
fact_trips AS (
  SELECT vendor_id, pu_key AS PU_date_id, do_key AS DO_date_id, passenger_count, trip_distance,
         PU_location_id, DO_location_id, payment_type, {_MONEY}
  FROM trip_keys
  WHERE pu_key IN (SELECT time_id FROM times) AND do_key IN (SELECT time_id FROM times)),
reading_keys AS (
  SELECT *, CASE WHEN hour BETWEEN 0 AND 23
                 THEN CAST({_key("date")} + hour AS BIGINT) END AS time_id
  FROM staged_readings),
location_pairs AS (SELECT DISTINCT nta_code, location_id FROM locations),
fact_temperatures AS (
  SELECT r.time_id, p.location_id, r.air_temp, r.install_type
  FROM reading_keys r JOIN location_pairs p ON r.nta_code = p.nta_code
  WHERE r.time_id IN (SELECT time_id FROM times)),
fact_trips_compat AS (
  SELECT s.vendor_id, tp.time_id AS PU_date_id, td.time_id AS DO_date_id, s.passenger_count,
         s.trip_distance, s.PU_location_id, s.DO_location_id, s.payment_type,
         s.fare_amount, s.extra, s.mta_tax, s.tip_amount, s.tolls_amount,
         s.improvement_surcharge, s.total_amount
  FROM staged_trips s
  JOIN times tp ON s.month = tp.month AND s.PU_day = tp.day AND s.PU_hour = tp.hour
  JOIN times td ON s.month = td.month AND s.DO_day = td.day AND s.DO_hour = td.hour),
fact_temperatures_compat AS (
  SELECT t.time_id, l.location_id, r.air_temp, r.install_type
  FROM staged_readings r
  JOIN times t ON t.month = r.month AND t.day = r.day AND t.hour = r.hour
  JOIN locations l ON l.nta_code = r.nta_code),
valid_temps AS (
  SELECT time_id, location_id, avg(air_temp) AS avg_temp FROM fact_temperatures
  WHERE air_temp IS NOT NULL AND NOT isnan(air_temp) GROUP BY time_id, location_id),
pickups AS (
  SELECT PU_date_id AS time_id, PU_location_id AS location_id, count(*) AS trips
  FROM fact_trips WHERE PU_location_id IS NOT NULL GROUP BY 1, 2),
panel AS (
  SELECT v.time_id, v.location_id, v.avg_temp, CAST(COALESCE(p.trips, 0) AS BIGINT) AS trips
  FROM valid_temps v LEFT JOIN pickups p
    ON v.time_id = p.time_id AND v.location_id = p.location_id)
"""


def _with(body: str) -> str:
    """``body`` after the shared CTEs; a body starting with ',' adds CTEs of its own first."""
    return f"WITH {_BASE.strip()}\n{body.strip()}\n"


def _valid(column: str) -> str:
    return f"({column} IS NOT NULL AND NOT isnan({column}))"


def _missing_expr(schema) -> str:
    parts = []
    for field in schema.fields:
        floating = field.dataType.typeName() in ("double", "float")
        cond = f"{field.name} IS NULL OR isnan({field.name})" if floating else f"{field.name} IS NULL"
        parts.append(f"count(*) FILTER (WHERE {cond})")
    return " + ".join(parts)


_STAR = (("times", TIMES), ("locations", LOCATIONS), ("trips", TRIP_FACT), ("temperatures", TEMPERATURE_FACT))
_STAR_SOURCES = {"times": "times", "locations": "locations", "trips": "fact_trips", "temperatures": "fact_temperatures"}

SCAN_TAXI_ZONES_SQL = _with("SELECT * FROM zones")
SCAN_SENSOR_READINGS_SQL = _with(
    "SELECT sensor_id, air_temp, date, hour, latitude, longitude, year, install_type, boro_name, "
    "nta_code FROM sensor_readings"
)
SCAN_TAXI_TRIPS_SQL = _with("SELECT * FROM raw_trips")
SCAN_NTA_ROWS_SQL = _with("SELECT * FROM ntas")
STAGE_TRIPS_SQL = _with("SELECT * FROM staged_trips")
STAGE_READINGS_SQL = _with("SELECT * FROM staged_readings")
SPLIT_ZONE_NAMES_SQL = _with("SELECT * FROM zones_split")
SPLIT_NTA_NAMES_SQL = _with("SELECT * FROM ntas_split")
FILTER_PERIOD_SQL = _with("SELECT * FROM period_readings")
DIM_TIMES_SQL = _with("SELECT * FROM times")
DIM_LOCATIONS_SQL = _with("SELECT * FROM locations")
DIM_LOCATIONS_BY_BOROUGH_SQL = _with(
    """SELECT z.location_id, z.boro_name, n.nta_code, z.nta_name, z.service_zone
    FROM zones_split z JOIN ntas_split n ON z.nta_name = n.nta_name AND z.boro_name = n.boro_name"""
)
FACT_TRIPS_SQL = _with("SELECT * FROM fact_trips")
FACT_TRIPS_COMPAT_SQL = _with("SELECT * FROM fact_trips_compat")
FACT_TEMPERATURES_SQL = _with("SELECT * FROM fact_temperatures")
FACT_TEMPERATURES_COMPAT_SQL = _with("SELECT * FROM fact_temperatures_compat")
UNPARSED_TRIP_ROWS_SQL = _with(
    f"""SELECT vendor_id, PU_date, DO_date, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, PU_location_id, DO_location_id, payment_type, {_MONEY},
       CASE WHEN pu_ts IS NULL AND do_ts IS NULL THEN 'both'
            WHEN pu_ts IS NULL THEN 'pickup' ELSE 'dropoff' END AS reason
    FROM trip_times WHERE pu_ts IS NULL OR do_ts IS NULL"""
)

HOURLY_TRIP_COUNTS_SQL = _with(
    "SELECT PU_date_id, PU_location_id, count(*) AS trips FROM fact_trips GROUP BY 1, 2"
)
AVG_TEMP_PER_LOCATION_HOUR_SQL = _with(
    f"""SELECT time_id, location_id, count(*) AS readings,
       count(*) FILTER (WHERE {_valid("air_temp")}) AS valid_readings,
       avg(air_temp) FILTER (WHERE {_valid("air_temp")}) AS avg_temp
    FROM fact_temperatures GROUP BY 1, 2"""
)
DEMAND_TEMPERATURE_PANEL_SQL = _with("SELECT * FROM panel")
DEMAND_BY_TEMPERATURE_BAND_SQL = _with(
    """SELECT CAST(floor(avg_temp / 5) * 5 AS BIGINT) AS temp_band, count(*) AS location_hours,
       CAST(sum(trips) AS BIGINT) AS trips
    FROM panel GROUP BY 1"""
)
DEMAND_BY_TEMPERATURE_BAND_BOROUGH_SQL = _with(
    """SELECT z.boro_name, CAST(floor(p.avg_temp / 5) * 5 AS BIGINT) AS temp_band,
       count(*) AS location_hours, CAST(sum(p.trips) AS BIGINT) AS trips
    FROM panel p LEFT JOIN zones z ON z.location_id = p.location_id GROUP BY 1, 2"""
)
DEMAND_TEMPERATURE_CORRELATION_SQL = _with(
    """SELECT location_id, count(*) AS location_hours,
       CASE WHEN count(*) >= 2 AND min(avg_temp) < max(avg_temp) AND min(trips) < max(trips)
            THEN covar_pop(avg_temp, trips) / sqrt(var_pop(avg_temp) * var_pop(trips)) END
         AS correlation
    FROM panel GROUP BY 1"""
)
DEMAND_TEMPERATURE_REGRESSION_SQL = _with(
    """SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(avg_temp) < max(avg_temp)
            THEN avg(trips) - covar_pop(avg_temp, trips) / var_pop(avg_temp) * avg(avg_temp) END
         AS intercept,
       CASE WHEN count(*) >= 2 AND min(avg_temp) < max(avg_temp)
            THEN covar_pop(avg_temp, trips) / var_pop(avg_temp) END AS slope,
       CASE WHEN count(*) >= 2 AND min(avg_temp) < max(avg_temp) AND min(trips) < max(trips)
            THEN 1 - (var_pop(trips) - covar_pop(avg_temp, trips) * covar_pop(avg_temp, trips)
                      / var_pop(avg_temp)) / var_pop(trips) END AS r2
    FROM panel"""
)
DEMAND_LIFT_IN_HOT_HOURS_SQL = _with(
    """SELECT location_id, count(*) FILTER (WHERE avg_temp >= 85) AS hot_hours,
       count(*) FILTER (WHERE avg_temp < 85) AS other_hours,
       avg(trips) FILTER (WHERE avg_temp >= 85) AS hot_trips_per_hour,
       avg(trips) FILTER (WHERE avg_temp < 85) AS other_trips_per_hour,
       CASE WHEN avg(trips) FILTER (WHERE avg_temp < 85) <> 0
            THEN avg(trips) FILTER (WHERE avg_temp >= 85) / avg(trips) FILTER (WHERE avg_temp < 85)
       END AS lift
    FROM panel GROUP BY 1"""
)
WEEKLY_DEMAND_TEMPERATURE_ELASTICITY_SQL = _with(
    """, weekly AS (
      SELECT location_id, avg_temp, trips,
             date_trunc('week', make_date(CAST(time_id // 1000000 AS INTEGER),
               CAST(time_id // 10000 % 100 AS INTEGER), CAST(time_id // 100 % 100 AS INTEGER)) + INTERVAL 1 DAY)
               - INTERVAL 1 DAY AS week_start
      FROM panel WHERE NOT isinf(avg_temp))
    SELECT location_id, CAST(week_start AS DATE) AS week_start, count(*) AS location_hours,
           avg(trips) AS mean_trips,
           CASE WHEN max(avg_temp) - min(avg_temp) >= 1e-9 AND sum(trips) > 0
                THEN regr_slope(trips, avg_temp) / avg(trips) END AS change_per_degree
    FROM weekly GROUP BY 1, 2"""
)
DEMAND_BY_WEEKDAY_HOUR_SQL = _with(
    """SELECT t.weekday, t.hour,
       CAST(sum((SELECT count(*) FROM fact_trips f WHERE f.PU_date_id = t.time_id)) AS BIGINT)
         AS trips,
       count(*) AS days
    FROM times t GROUP BY 1, 2"""
)
DAILY_DEMAND_AND_TEMPERATURE_SQL = _with(
    f"""SELECT d.day,
       (SELECT count(*) FROM fact_trips f
         WHERE CAST(f.PU_date_id / 100 AS BIGINT) = year(d.day) * 10000 + month(d.day) * 100 + day(d.day))
         AS trips,
       (SELECT avg(air_temp) FROM fact_temperatures m
         WHERE {_valid("m.air_temp")}
           AND CAST(m.time_id / 100 AS BIGINT) = year(d.day) * 10000 + month(d.day) * 100 + day(d.day))
         AS avg_temp
    FROM (SELECT DISTINCT make_date(year, month, day) AS day FROM times) d"""
)
REVENUE_BY_PICKUP_ZONE_SQL = _with(
    ", ".join(
        ["SELECT PU_location_id, count(*) AS trips"]
        + [
            f"CAST(COALESCE(sum(CAST(round(CASE WHEN {_valid(c)} THEN {c} END, 2) AS DECIMAL(18,2))),"
            f" 0) AS DECIMAL(18,2)) AS {alias}"
            for c, alias in (("fare_amount", "fare"), ("tip_amount", "tips"), ("total_amount", "total"))
        ]
    )
    + " FROM fact_trips GROUP BY 1"
)
OD_TRIP_COUNTS_SQL = _with(
    f"""SELECT PU_location_id, DO_location_id, count(*) AS trips,
       avg(trip_distance) FILTER (WHERE {_valid("trip_distance")}) AS avg_distance
    FROM fact_trips GROUP BY 1, 2"""
)
TOP_PICKUP_ZONES_SQL = _with(
    """SELECT CAST(row_number() OVER (ORDER BY c.trips DESC, c.location_id) AS INTEGER) AS rank,
       c.location_id, z.boro_name, z.nta_name AS zone_name, c.trips
    FROM (SELECT PU_location_id AS location_id, count(*) AS trips FROM fact_trips
          WHERE PU_location_id IS NOT NULL GROUP BY 1
          ORDER BY trips DESC, location_id LIMIT 10) c
    LEFT JOIN zones z ON z.location_id = c.location_id"""
)
TEMPERATURE_BY_BOROUGH_HOUR_SQL = _with(
    f"""SELECT boro_name, time_id, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       avg(air_temp) FILTER (WHERE {_valid("air_temp")}) AS avg_temp
    FROM reading_keys WHERE time_id IN (SELECT time_id FROM times) GROUP BY 1, 2"""
)
SENSOR_HOUR_COVERAGE_SQL = _with(
    f"""SELECT sensor_id, count(*) AS readings, count(DISTINCT (date, hour)) AS hours,
       count(*) - count(DISTINCT (date, hour)) AS repeated,
       count(DISTINCT (date, hour)) / {_HOURS_IN_PERIOD}.0 AS coverage
    FROM period_readings WHERE hour BETWEEN 0 AND 23 GROUP BY 1"""
)
TRIP_DROP_REASONS_SQL = _with(
    """SELECT CASE WHEN pu_key IS NULL OR do_key IS NULL THEN 'unparsed_time'
            WHEN pu_key NOT IN (SELECT time_id FROM times) THEN 'pickup_hour_not_in_times'
            WHEN do_key NOT IN (SELECT time_id FROM times) THEN 'dropoff_hour_not_in_times'
            ELSE 'kept' END AS reason, count(*) AS trips
    FROM trip_keys GROUP BY 1"""
)
READING_DROP_REASONS_SQL = _with(
    f"""SELECT CASE WHEN date IS NULL THEN 'unparsed_date'
            WHEN hour IS NULL OR hour < 0 OR hour > 23 THEN 'invalid_hour'
            WHEN date < {_START} OR date >= {_END} THEN 'outside_period'
            WHEN nta_code IS NULL OR nta_code NOT IN (SELECT nta_code FROM locations) THEN 'no_location'
            ELSE 'kept' END AS reason, count(*) AS readings
    FROM staged_readings GROUP BY 1"""
)
HOURS_WITHOUT_READINGS_SQL = _with(
    f"""SELECT CAST({_key("ts")} AS BIGINT) AS time_id, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour
    FROM (SELECT unnest(range({_START}, {_END}, INTERVAL 1 HOUR)) AS ts) h
    WHERE {_key("ts")} NOT IN (SELECT time_id FROM times)"""
)
UNMATCHED_ZONES_SQL = _with(
    "SELECT * FROM zones WHERE location_id NOT IN (SELECT location_id FROM locations)"
)
UNMATCHED_NTA_CODES_SQL = _with(
    "SELECT * FROM ntas WHERE nta_code IS NULL OR nta_code NOT IN (SELECT nta_code FROM locations)"
)
ZONE_NAME_MATCH_GAIN_SQL = _with(
    """SELECT 'unsplit' AS method, count(*) AS pairs, count(DISTINCT z.location_id) AS zones
    FROM zones z JOIN ntas n ON z.nta_name = n.nta_name
    UNION ALL
    SELECT 'split', count(*), count(DISTINCT location_id) FROM locations"""
)
DUPLICATE_LOCATION_IDS_SQL = _with(
    """SELECT location_id, count(*) AS n_rows, count(DISTINCT nta_code) AS n_codes
    FROM locations GROUP BY 1 HAVING count(*) > 1"""
)
STAR_KEY_INTEGRITY_SQL = _with(
    """SELECT 'trip_pickup_time' AS check_name,
           count(*) FILTER (WHERE PU_date_id NOT IN (SELECT time_id FROM times)) AS violations
    FROM fact_trips
    UNION ALL SELECT 'trip_dropoff_time',
           count(*) FILTER (WHERE DO_date_id NOT IN (SELECT time_id FROM times)) FROM fact_trips
    UNION ALL SELECT 'temperature_time',
           count(*) FILTER (WHERE time_id NOT IN (SELECT time_id FROM times)) FROM fact_temperatures
    UNION ALL SELECT 'temperature_location',
           count(*) FILTER (WHERE location_id NOT IN (SELECT location_id FROM locations))
    FROM fact_temperatures
    UNION ALL SELECT 'trip_pickup_location',
           count(*) FILTER (WHERE PU_location_id IS NULL
                            OR PU_location_id NOT IN (SELECT location_id FROM locations))
    FROM fact_trips
    UNION ALL SELECT 'trip_dropoff_location',
           count(*) FILTER (WHERE DO_location_id IS NULL
                            OR DO_location_id NOT IN (SELECT location_id FROM locations))
    FROM fact_trips"""
)
TRIPS_UNKNOWN_LOCATIONS_SQL = _with(
    """SELECT 'pickup' AS role, PU_location_id AS location_id, count(*) AS trips FROM fact_trips
    WHERE PU_location_id IS NULL OR PU_location_id NOT IN (SELECT location_id FROM locations)
    GROUP BY 1, 2
    UNION ALL
    SELECT 'dropoff', DO_location_id, count(*) FROM fact_trips
    WHERE DO_location_id IS NULL OR DO_location_id NOT IN (SELECT location_id FROM locations)
    GROUP BY 1, 2"""
)
REPEATED_RAW_ROWS_SQL = _with(
    """SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated
    FROM (
      SELECT 'taxi_trips' AS table_name, (SELECT count(*) FROM raw_trips) AS row_count,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_trips)) AS distinct_rows
      UNION ALL
      SELECT 'sensor_readings', (SELECT count(*) FROM sensor_readings),
             (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_readings))) c"""
)
STAR_ROW_COUNTS_SQL = _with(
    """SELECT 'zones_raw' AS relation, count(*) AS row_count FROM zones
    UNION ALL SELECT 'zones_split', count(*) FROM zones_split
    UNION ALL SELECT 'ntas_raw', count(*) FROM ntas
    UNION ALL SELECT 'ntas_split', count(*) FROM ntas_split
    UNION ALL SELECT 'readings_raw', count(*) FROM sensor_readings
    UNION ALL SELECT 'trips_raw', count(*) FROM raw_trips
    UNION ALL SELECT 'trips_unparsed', count(*) FROM staged_trips
              WHERE PU_date IS NULL OR DO_date IS NULL
    UNION ALL SELECT 'times', count(*) FROM times
    UNION ALL SELECT 'locations', count(*) FROM locations
    UNION ALL SELECT 'trips', count(*) FROM fact_trips
    UNION ALL SELECT 'temperatures', count(*) FROM fact_temperatures"""
)


def _missing_profile() -> str:
    parts = []
    for name, schema in _STAR:
        for field in schema.fields:
            floating = field.dataType.typeName() in ("double", "float")
            col = field.name
            cond = f"{col} IS NULL OR isnan({col})" if floating else f"{col} IS NULL"
            parts.append(
                f"SELECT '{name}' AS table_name, '{col}' AS column_name, "
                f"count(*) FILTER (WHERE {cond}) AS n_missing FROM {_STAR_SOURCES[name]}"
            )
    return "\nUNION ALL ".join(parts)


def _table_stats(sources: dict[str, str] = _STAR_SOURCES) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, "
        f"CAST({_missing_expr(schema)} AS BIGINT) AS missing_values FROM {sources[name]}"
        for name, schema in _STAR
    )


def _build_report(sources: dict[str, str] = _STAR_SOURCES) -> str:
    return f"""SELECT table_name, row_count, missing_values,
       (SELECT count(*) FROM times) = {_HOURS_IN_PERIOD}
         AND (SELECT sum(missing_values) FROM ({_table_stats(sources)}) t) = 0 AS gate_passed
    FROM ({_table_stats(sources)}) s"""


MISSING_PROFILE_SQL = _with(_missing_profile())
CHECK_ROW_COUNT_SQL = _with(
    f"""SELECT 'times' AS table_name, count(*) AS observed, CAST({_HOURS_IN_PERIOD} AS BIGINT) AS expected,
       count(*) = {_HOURS_IN_PERIOD} AS passed FROM times"""
)
CHECK_NO_MISSING_SQL = _with(
    f"""SELECT table_name, missing_values AS observed, missing_values = 0 AS passed
    FROM ({_table_stats()}) s"""
)
QUALITY_GATE_SQL = _with(
    f"""SELECT 'hour_count' AS check_name, 'times' AS table_name, count(*) AS observed,
       CAST({_HOURS_IN_PERIOD} AS BIGINT) AS expected, count(*) = {_HOURS_IN_PERIOD} AS passed
    FROM times
    UNION ALL
    SELECT 'no_missing', table_name, missing_values, CAST(0 AS BIGINT), missing_values = 0
    FROM ({_table_stats()}) s"""
)
BUILD_STAR_SCHEMA_SQL = _with(_build_report())
BUILD_STAR_COMPAT_SQL = _with(
    _build_report(
        {
            "times": "times",
            "locations": "locations",
            "trips": "fact_trips_compat",
            "temperatures": "fact_temperatures_compat",
        }
    )
)
PREVIEW_ROWS_SQL = _with(
    "SELECT * FROM fact_trips ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in TRIP_FACT.fieldNames())
    + " LIMIT 5"
)
SQL_OVER_STAR_SQL = _with(
    """SELECT t.weekday, count(*) AS trips
    FROM fact_trips f JOIN times t ON f.PU_date_id = t.time_id GROUP BY 1"""
)
TRIPS_FOR_PICKUP_ZONE_SQL = _with("SELECT * FROM fact_trips WHERE PU_location_id = 87")
STREAM_HOURLY_DEMAND_SQL = _with(
    f"""SELECT date_trunc('hour', PU_date) AS pickup_hour, PU_location_id, count(*) AS trips
    FROM staged_trips WHERE PU_date >= {_START} AND PU_date < {_END} GROUP BY 1, 2"""
)
STREAM_DEMAND_TEMPERATURE_JOIN_SQL = DEMAND_TEMPERATURE_PANEL_SQL

# Writers return their table as read back, so they state the same rows as the tables.
SINK_TIMES_SQL = DIM_TIMES_SQL
SINK_LOCATIONS_SQL = DIM_LOCATIONS_SQL
SINK_TRIPS_SQL = FACT_TRIPS_SQL
SINK_TEMPERATURES_SQL = FACT_TEMPERATURES_SQL
SINK_TRIPS_BY_PICKUP_ZONE_SQL = FACT_TRIPS_SQL
STREAM_TRIP_FACT_SQL = FACT_TRIPS_SQL
STREAM_TEMPERATURE_FACT_SQL = FACT_TEMPERATURES_SQL
RESTART_STAR_BUILD_SQL = BUILD_STAR_SCHEMA_SQL



# Backfill of June, July and August 2018: a time_id belongs to exactly one month, so a trip counts
# for a month only when both of its hours are in that month's dimension.
BACKFILL_RECONCILIATION_SQL = _with(
    """, br_months AS (
      SELECT * FROM (VALUES ('2018-06', DATE '2018-06-01'), ('2018-07', DATE '2018-07-01'),
                            ('2018-08', DATE '2018-08-01')) p(period, first_day)),
    br_hours AS (SELECT DISTINCT time_id FROM reading_keys WHERE time_id IS NOT NULL),
    br_trips AS (
      SELECT date_trunc('month', PU_date) AS pu_month, date_trunc('month', DO_date) AS do_month,
             pu_key IN (SELECT time_id FROM br_hours) AND do_key IN (SELECT time_id FROM br_hours) AS known
      FROM trip_keys WHERE PU_date IS NOT NULL AND DO_date IS NOT NULL)
    SELECT period, count(*) FILTER (WHERE known AND do_month = first_day) AS kept_trips,
           count(*) FILTER (WHERE do_month = first_day + INTERVAL 1 MONTH) AS crossing_trips,
           count(*) FILTER (WHERE known AND do_month = first_day + INTERVAL 1 MONTH) AS recoverable_trips
    FROM br_months LEFT JOIN br_trips ON pu_month = first_day GROUP BY 1"""
)
BACKFILL_PERIODS_SQL = _with(
    """, bf_periods AS (SELECT * FROM (VALUES ('2018-06'), ('2018-07'), ('2018-08')) p(period)),
    bf_times AS (
      SELECT DISTINCT strftime(date, '%Y-%m') AS period,
             CAST(year(date) * 1000000 + month(date) * 10000 + day(date) * 100 + hour AS BIGINT)
               AS time_id
      FROM staged_readings
      WHERE date >= TIMESTAMP '2018-06-01' AND date < TIMESTAMP '2018-09-01'
        AND hour BETWEEN 0 AND 23),
    bf_trips AS (
      SELECT p.period FROM trip_keys k
      JOIN bf_times p ON k.pu_key = p.time_id
      JOIN bf_times d ON k.do_key = d.time_id AND d.period = p.period),
    bf_temps AS (
      SELECT t.period FROM reading_keys r
      JOIN bf_times t ON r.time_id = t.time_id
      JOIN location_pairs l ON r.nta_code = l.nta_code),
    bf_counts AS (
      SELECT period, 'times' AS table_name, count(*) AS n FROM bf_times GROUP BY 1
      UNION ALL SELECT period, 'trips', count(*) FROM bf_trips GROUP BY 1
      UNION ALL SELECT period, 'temperatures', count(*) FROM bf_temps GROUP BY 1)
    SELECT p.period, t.table_name,
           CAST(CASE WHEN t.table_name = 'locations' THEN (SELECT count(*) FROM locations)
                     ELSE COALESCE(c.n, 0) END AS BIGINT) AS row_count
    FROM bf_periods p
    CROSS JOIN (VALUES ('times'), ('locations'), ('trips'), ('temperatures')) t(table_name)
    LEFT JOIN bf_counts c ON c.period = p.period AND c.table_name = t.table_name"""
)

# Location-hours with a finite temperature, their day and their set of like hours.
_LIKE_HOURS = """, lh AS (
      SELECT *, time_id // 100 AS day, time_id % 100 AS h,
             dayofweek(strptime(CAST(time_id // 100 AS VARCHAR), '%Y%m%d')) AS wd
      FROM panel WHERE isfinite(avg_temp)),
    lh_sets AS (
      SELECT location_id, wd, h, count(*) AS n, max(avg_temp) - min(avg_temp) >= 1e-9 AS varies,
             regr_sxx(trips, avg_temp) AS sxx, regr_sxy(trips, avg_temp) AS sxy, regr_syy(trips, avg_temp) AS syy
      FROM lh GROUP BY ALL),
    lh_zones AS (
      SELECT location_id, CAST(sum(n) AS BIGINT) AS location_hours,
             CASE WHEN bool_or(varies) THEN sum(sxy) / sum(sxx) END AS trips_per_degree
      FROM lh_sets GROUP BY 1)"""
TEMPERATURE_EFFECT_LIKE_HOURS_SQL = _with(f"{_LIKE_HOURS} SELECT * FROM lh_zones")
# Every slope is fitted afresh without each day.
HEAT_EFFECT_MARGIN_SQL = _with(
    f"""{_LIKE_HOURS}, lh_days AS (SELECT DISTINCT location_id, day FROM lh),
    without_sets AS (
      SELECT d.location_id, d.day, wd, h, max(avg_temp) - min(avg_temp) >= 1e-9 AS varies,
             regr_sxx(trips, avg_temp) AS sxx, regr_sxy(trips, avg_temp) AS sxy
      FROM lh_days d LEFT JOIN lh ON lh.location_id = d.location_id AND lh.day <> d.day GROUP BY ALL),
    without AS (
      SELECT location_id, day, CASE WHEN bool_or(varies) THEN sum(sxy) / sum(sxx) END AS s
      FROM without_sets GROUP BY 1, 2),
    errors AS (
      SELECT location_id, count(*) AS days, CASE WHEN count(*) >= 2 AND count(s) = count(*)
               THEN sqrt((count(*) - 1) * var_pop(s)) END AS standard_error
      FROM without GROUP BY 1)
    SELECT location_id, days, trips_per_degree, CASE WHEN trips_per_degree IS NOT NULL THEN standard_error END AS standard_error
    FROM lh_zones JOIN errors USING (location_id)"""
)
DEMAND_FACTOR_SHARES_SQL = _with(
    f"""{_LIKE_HOURS}, e AS (
      SELECT (SELECT count(*) * var_pop(trips) FROM lh) AS e1, (SELECT count(*) FROM lh) AS n,
             (SELECT sum(e) FROM (SELECT count(*) * var_pop(trips) AS e FROM lh GROUP BY location_id)) AS e2,
             (SELECT sum(syy) FROM lh_sets) AS e3, (SELECT count(*) FROM lh_sets) AS sets,
             (SELECT count(*) FROM lh_zones) AS zones, (SELECT count(trips_per_degree) FROM lh_zones) AS slopes,
             (SELECT COALESCE(sum(g), 0) FROM (SELECT sum(sxy) * sum(sxy) / sum(sxx) AS g FROM lh_sets
                                 GROUP BY location_id HAVING bool_or(varies))) AS gained),
    listed AS (
      SELECT 'zone' AS factor, e1 - e2 AS removed, zones - 1 AS free_values, e1, n FROM e
      UNION ALL SELECT 'weekly_rhythm', e2 - e3, sets - zones, e1, n FROM e
      UNION ALL SELECT 'temperature', gained, slopes, e1, n FROM e
      UNION ALL SELECT 'rest', e3 - gained, n - sets - slopes, e1, n FROM e)
    SELECT factor, CASE WHEN e1 > 1e-9 THEN removed / e1 END AS share, CAST(free_values AS BIGINT) AS free_values
    FROM listed WHERE n > 0"""
)
COMPLETE_DEMAND_PANEL_SQL = _with(
    """, borough_temps AS (
      SELECT time_id, upper(boro_name) AS boro, avg(air_temp) AS borough_temp FROM reading_keys
      WHERE air_temp IS NOT NULL AND NOT isnan(air_temp) AND boro_name IS NOT NULL GROUP BY 1, 2)
    SELECT t.time_id, z.location_id, COALESCE(p.trips, 0) AS trips, COALESCE(v.avg_temp, b.borough_temp) AS avg_temp,
           CASE WHEN v.avg_temp IS NOT NULL THEN 'zone' WHEN b.borough_temp IS NOT NULL THEN 'borough' ELSE 'none' END AS temp_source
    FROM times t CROSS JOIN zones z
    LEFT JOIN pickups p ON p.time_id = t.time_id AND p.location_id = z.location_id
    LEFT JOIN panel v ON v.time_id = t.time_id AND v.location_id = z.location_id
    LEFT JOIN borough_temps b ON b.time_id = t.time_id AND b.boro = upper(z.boro_name)"""
)
# Trips meet every hour that they overlap; the peak is looked up at each pickup and each full hour.
TRIPS_UNDER_WAY_SQL = _with(
    f""", under_way AS (
      SELECT PU_location_id, greatest(PU_date, {_START}) AS b, least(DO_date, {_END}) AS e FROM staged_trips
      WHERE DO_date > PU_date AND DO_date > {_START} AND PU_date < {_END}),
    touched AS (
      SELECT PU_location_id, unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour, b, e
      FROM under_way),
    clipped AS (SELECT PU_location_id, hour, greatest(b, hour) AS b, least(e, hour + INTERVAL 1 HOUR) AS e FROM touched),
    moments AS (SELECT DISTINCT PU_location_id, hour, b AS moment FROM clipped),
    at_once AS (
      SELECT m.PU_location_id, m.hour, m.moment, count(*) AS n FROM moments m JOIN clipped c
        ON c.PU_location_id IS NOT DISTINCT FROM m.PU_location_id AND c.hour = m.hour AND c.b <= m.moment AND c.e > m.moment
      GROUP BY ALL),
    peaks AS (SELECT PU_location_id, hour, max(n) AS peak FROM at_once GROUP BY ALL),
    sums AS (
      SELECT PU_location_id, hour, count(*) AS trips, sum(epoch(e) - epoch(b)) / 60 AS trip_minutes FROM clipped GROUP BY ALL)
    SELECT s.hour, s.PU_location_id, trips, peak, trip_minutes FROM sums s JOIN peaks p
      ON p.hour = s.hour AND p.PU_location_id IS NOT DISTINCT FROM s.PU_location_id"""
)
DEMAND_SHIFTS_SQL = _with(
    f""", grid AS (
      SELECT z AS PU_location_id, {_START} + INTERVAL (i) HOUR AS hour
      FROM (SELECT DISTINCT PU_location_id AS z FROM staged_trips
            WHERE PU_date >= {_START} AND PU_date < {_END} AND PU_location_id IS NOT NULL), range({_HOURS_IN_PERIOD}) r(i)),
    counted AS (
      SELECT PU_location_id, date_trunc('hour', PU_date) AS hour, count(*) AS n FROM staged_trips GROUP BY 1, 2),
    demand AS (
      SELECT g.PU_location_id, g.hour, COALESCE(n, 0) AS n,
             avg(COALESCE(n, 0)) OVER (PARTITION BY g.PU_location_id, dayofweek(g.hour), hour(g.hour)) AS usual
      FROM grid g LEFT JOIN counted c ON c.PU_location_id = g.PU_location_id AND c.hour = g.hour),
    drifts AS (SELECT *, abs(sum(n - usual) OVER (PARTITION BY PU_location_id ORDER BY hour)) AS drift FROM demand),
    furthest AS (SELECT PU_location_id, max(drift) AS most, sum(n) AS pickups FROM drifts GROUP BY 1),
    shifts AS (
      SELECT d.PU_location_id, most, pickups, CASE WHEN most > 1e-6 THEN min(hour) + INTERVAL 1 HOUR END AS shift_hour
      FROM drifts d JOIN furthest f ON f.PU_location_id = d.PU_location_id AND drift >= most - 1e-6
      GROUP BY d.PU_location_id, most, pickups)
    SELECT s.PU_location_id, shift_hour,
           sum(n) FILTER (WHERE hour < shift_hour) / sum(usual) FILTER (WHERE hour < shift_hour) AS level_before,
           sum(n) FILTER (WHERE hour >= shift_hour) / sum(usual) FILTER (WHERE hour >= shift_hour) AS level_after,
           CASE WHEN most > 1e-6 THEN most / sqrt(pickups) ELSE 0.0 END AS strength
    FROM shifts s JOIN demand d ON d.PU_location_id = s.PU_location_id GROUP BY s.PU_location_id, shift_hour, most, pickups"""
)
_FINITE_READINGS = """, finite AS (
      SELECT *, date + INTERVAL (hour) HOUR AS moment FROM period_readings WHERE hour BETWEEN 0 AND 23 AND isfinite(air_temp))"""
FAULTY_SENSORS_SQL = _with(
    f"""{_FINITE_READINGS}, hourly AS (
      SELECT upper(boro_name) AS boro_name, moment, sensor_id, avg(air_temp) AS temp FROM finite
      WHERE boro_name IS NOT NULL GROUP BY 1, 2, 3),
    middles AS (SELECT boro_name, moment, median(temp) AS middle FROM hourly GROUP BY 1, 2 HAVING count(*) >= 3),
    distances AS (SELECT boro_name, sensor_id, abs(temp - middle) AS distance FROM hourly JOIN middles USING (boro_name, moment)),
    usual AS (SELECT boro_name, median(distance) AS usual FROM distances GROUP BY 1),
    scores AS (
      SELECT sensor_id, boro_name, count(*) AS hours, CASE WHEN usual >= 1e-9 THEN median(distance) / usual END AS score
      FROM distances JOIN usual USING (boro_name) GROUP BY sensor_id, boro_name, usual)
    SELECT *, score > 4 AS faulty FROM scores"""
)
FILL_SENSOR_GAPS_SQL = _with(
    f"""{_FINITE_READINGS}, measured AS (SELECT sensor_id, moment, avg(air_temp) AS temp FROM finite GROUP BY 1, 2),
    spans AS (
      SELECT sensor_id, unnest(generate_series(min(moment), max(moment), INTERVAL 1 HOUR)) AS moment FROM measured GROUP BY sensor_id),
    around AS (
      SELECT s.sensor_id, s.moment, m.temp,
             max(m.moment) OVER (PARTITION BY s.sensor_id ORDER BY s.moment) AS before,
             min(m.moment) OVER (PARTITION BY s.sensor_id ORDER BY s.moment DESC) AS after
      FROM spans s LEFT JOIN measured m ON m.sensor_id = s.sensor_id AND m.moment = s.moment),
    gaps AS (
      SELECT a.*, b.temp AS t0, c.temp AS t1, date_diff('hour', before, after) AS steps, date_diff('hour', before, a.moment) AS step
      FROM around a JOIN measured b ON b.sensor_id = a.sensor_id AND b.moment = before
      JOIN measured c ON c.sensor_id = a.sensor_id AND c.moment = after)
    SELECT sensor_id, moment AS hour,
           CASE WHEN temp IS NOT NULL THEN temp WHEN steps <= 4 THEN t0 + (t1 - t0) * step / steps END AS air_temp,
           CASE WHEN temp IS NOT NULL THEN 'measured' WHEN steps <= 4 THEN 'filled' ELSE 'open' END AS source
    FROM gaps"""
)
DAILY_STAR_UPDATE_SQL = _with(
    f""", star_days AS (
      SELECT time_id // 100 AS d, 'times' AS table_name FROM times
      UNION ALL SELECT greatest(PU_date_id, DO_date_id) // 100, 'trips' FROM fact_trips
      UNION ALL SELECT time_id // 100, 'temperatures' FROM fact_temperatures),
    listed AS (
      SELECT CAST({_START} + INTERVAL (i) DAY AS DATE) AS day, table_name
      FROM range(31) r(i), (VALUES ('times'), ('trips'), ('temperatures')) t(table_name))
    SELECT day, l.table_name, count(d) AS rows_added FROM listed l
    LEFT JOIN star_days s ON s.table_name = l.table_name AND d = CAST(strftime(day, '%Y%m%d') AS BIGINT) GROUP BY ALL"""
)


def _without_repeats(sql: str) -> str:
    return sql.replace("FROM taxi_trips)", "FROM (SELECT DISTINCT * FROM taxi_trips))").replace(
        "FROM sensor_readings)", "FROM (SELECT DISTINCT * FROM sensor_readings))")


def _clean_counts(table: str, schema) -> str:
    cells = " OR ".join(
        f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "") for f in schema.fields)
    source = _STAR_SOURCES[table]
    return f"""SELECT '{table}' AS table_name, count(*) FILTER (WHERE NOT ({cells})) AS kept,
      count(*) FILTER (WHERE {cells}) AS quarantined FROM {source}"""


BUILD_CLEAN_STAR_SQL = f"""WITH clean AS ({_without_repeats(_with(" UNION ALL ".join(_clean_counts(*t) for t in _STAR)))}),
  built AS ({_with(" UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS n FROM {_STAR_SOURCES[t]}" for t, _ in _STAR))})
  SELECT table_name, kept, quarantined, n - kept - quarantined AS repeats_removed FROM clean JOIN built USING (table_name)"""
