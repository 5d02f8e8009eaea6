"""Declared schemas of the four raw inputs and the four star tables.

Raw inputs bind by position and every column is nullable: a declared NOT NULL is not
enforced by the readers, so completeness is checked by the quality gate instead.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
)

ZONES = _struct(
    ("location_id", IntegerType()),
    ("boro_name", StringType()),
    ("nta_name", StringType()),
    ("service_zone", StringType()),
)

READINGS = _struct(
    ("sensor_id", StringType()),
    ("air_temp", DoubleType()),
    ("date", StringType()),
    ("hour", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("year", IntegerType()),
    ("install_type", StringType()),
    ("boro_name", StringType()),
    ("nta_code", StringType()),
)

TRIPS = _struct(
    ("vendor_id", IntegerType()),
    ("PU_date", StringType()),
    ("DO_date", StringType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("ratecode_id", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PU_location_id", IntegerType()),
    ("DO_location_id", IntegerType()),
    ("payment_type", IntegerType()),
    *[(name, DoubleType()) for name in MONEY_COLUMNS],
)

# Neighbourhood rows as positional text cells; borough, code and name sit at 11, 12, 13.
NTA_ROWS = _struct(("sid", LongType()), ("cells", ArrayType(StringType())))
NTA_CELL_BOROUGH, NTA_CELL_CODE, NTA_CELL_NAME = 11, 12, 13

NTAS = _struct(
    ("boro_name", StringType()),
    ("nta_code", StringType()),
    ("nta_name", StringType()),
)

# Positional JSON document: {"data": [[cell, cell, ...], ...]}
NTA_DOCUMENT = _struct(("data", ArrayType(ArrayType(StringType()))))

STAGED_READINGS = _struct(
    ("sensor_id", StringType()),
    ("air_temp", DoubleType()),
    ("date", TimestampNTZType()),
    ("hour", IntegerType()),
    ("latitude", DoubleType()),
    ("longitude", DoubleType()),
    ("year", IntegerType()),
    ("install_type", StringType()),
    ("boro_name", StringType()),
    ("nta_code", StringType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
)

TIMES = _struct(
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day", IntegerType()),
    ("weekday", IntegerType()),
    ("hour", IntegerType()),
    ("time_id", LongType()),
)

LOCATIONS = _struct(
    ("location_id", IntegerType()),
    ("boro_name", StringType()),
    ("nta_code", StringType()),
    ("nta_name", StringType()),
    ("service_zone", StringType()),
)

TRIP_FACT = _struct(
    ("vendor_id", IntegerType()),
    ("PU_date_id", LongType()),
    ("DO_date_id", LongType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("PU_location_id", IntegerType()),
    ("DO_location_id", IntegerType()),
    ("payment_type", IntegerType()),
    *[(name, DoubleType()) for name in MONEY_COLUMNS],
)

TEMPERATURE_FACT = _struct(
    ("time_id", LongType()),
    ("location_id", IntegerType()),
    ("air_temp", DoubleType()),
    ("install_type", StringType()),
)

# Star table name -> (schema, partition columns of its written layout)
STAR_LAYOUT = {
    "times": (TIMES, ("weekday",)),
    "locations": (LOCATIONS, ("service_zone",)),
    "trips": (TRIP_FACT, ("PU_location_id", "DO_location_id")),
    "temperatures": (TEMPERATURE_FACT, ("location_id",)),
}
STAR_TABLES = tuple(STAR_LAYOUT)
