"""The two facts of the star: trips keyed to hours, readings keyed to hours and zones.

Both facts stream their large input through broadcast lookups, so neither the trips nor the
readings are shuffled, whatever their skew across zones or sensors.

Hour keys are computed from parsed text. Lookups on them compare null-safely (``<=>``): the
dimension has no NULL keys, so the result is the same as ``=``, but Spark then infers no
``IS NOT NULL`` filter on the key. Such a filter would be pushed below the projection and
repeat the whole text parse inside it, making the generated code too large to compile well.
For the same reason the facts' keys are declared non-NULL once the lookup has kept only known
hours (``known_key``), so later joins and groupings on them infer no such filter either.

``compat`` variants apply the legacy lookups, so that results can be compared with earlier runs:
the year is ignored when looking up an hour, the drop-off hour is looked up with the pickup's
month, and readings join every bridge row of their code, duplicates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import hour_key
from tripmart.operators.dimensions import time_key_of_reading
from tripmart.operators.joins import broadcast_if_small, broadcast_times, time_keys
from tripmart.operators.staging import filter_period, valid_hour
from tripmart.schemas import TEMPERATURE_FACT, TRIP_FACT
from tripmart.settings import JULY_2018, Period

TRIP_FACT_COLUMNS = tuple(TRIP_FACT.fieldNames())
TEMPERATURE_FACT_COLUMNS = tuple(TEMPERATURE_FACT.fieldNames())


def known_key(column: str):
    """A key column that a lookup has already proven non-NULL, typed as non-nullable."""
    return F.coalesce(F.col(column), F.lit(0).cast("long")).alias(column)


def _with_known_keys(df: DataFrame, columns: tuple[str, ...], *keys: str) -> DataFrame:
    return df.select(*[known_key(c) if c in keys else F.col(c) for c in columns])


def trip_hour_keys(staged_trips: DataFrame) -> DataFrame:
    """Staged trips with the pickup and drop-off hour keys (NULL when a time is NULL)."""
    return staged_trips.withColumns(
        {"PU_date_id": hour_key("PU_date"), "DO_date_id": hour_key("DO_date")}
    )


def fact_trips(
    staged_trips: DataFrame, times: DataFrame, period: Period = JULY_2018, also: tuple[str, ...] = ()
) -> DataFrame:
    """Trips whose pickup and drop-off hours are both in the time dimension.

    Two broadcast semi joins on arithmetic keys: no shuffle of the trips, no fan-out, and a
    trip ending in an hour outside the dimension drops. ``also`` names further columns to keep.
    """
    # One key set joined twice under two aliases: both sides are the same plan, so Spark
    # builds and broadcasts it once and reuses the exchange.
    keys = time_keys(times, period)
    pickup, dropoff = keys.alias("pickup"), keys.alias("dropoff")
    keyed = trip_hour_keys(staged_trips).alias("trip")
    kept = keyed.join(
        pickup, F.col("trip.PU_date_id").eqNullSafe(F.col("pickup.time_id")), "left_semi"
    ).join(dropoff, F.col("trip.DO_date_id").eqNullSafe(F.col("dropoff.time_id")), "left_semi")
    return _with_known_keys(kept, (*TRIP_FACT_COLUMNS, *also), "PU_date_id", "DO_date_id")


def _require_single_month(period: Period) -> None:
    if not period.is_single_month:
        raise ValueError("the legacy lookups are defined for single-month periods only")


def fact_trips_compat(
    staged_trips: DataFrame, times: DataFrame, period: Period = JULY_2018
) -> DataFrame:
    """Trip fact with the legacy lookups: (month, day, hour) only, drop-off with pickup month."""
    _require_single_month(period)
    pickup = broadcast_times(
        times.select(
            F.col("month").alias("pu_m"),
            F.col("day").alias("pu_d"),
            F.col("hour").alias("pu_h"),
            F.col("time_id").alias("PU_date_id"),
        ),
        period,
    )
    dropoff = broadcast_times(
        times.select(
            F.col("month").alias("do_m"),
            F.col("day").alias("do_d"),
            F.col("hour").alias("do_h"),
            F.col("time_id").alias("DO_date_id"),
        ),
        period,
    )
    joined = staged_trips.join(
        pickup,
        F.col("month").eqNullSafe(F.col("pu_m"))
        & F.col("PU_day").eqNullSafe(F.col("pu_d"))
        & F.col("PU_hour").eqNullSafe(F.col("pu_h")),
        "inner",
    ).join(
        dropoff,
        F.col("month").eqNullSafe(F.col("do_m"))
        & F.col("DO_day").eqNullSafe(F.col("do_d"))
        & F.col("DO_hour").eqNullSafe(F.col("do_h")),
        "inner",
    )
    return _with_known_keys(joined, TRIP_FACT_COLUMNS, "PU_date_id", "DO_date_id")


def location_pairs(locations: DataFrame) -> DataFrame:
    """Distinct (nta_code, location_id) pairs of the bridge, broadcast when small."""
    return broadcast_if_small(locations.select("nta_code", "location_id").distinct())


def keyed_readings(staged_readings: DataFrame, times: DataFrame, period: Period) -> DataFrame:
    """Staged readings whose hour key is a ``time_id`` of the dimension, with that key."""
    keys = time_keys(times, period).withColumnRenamed("time_id", "known_time_id")
    keyed = staged_readings.withColumn("time_id", time_key_of_reading())
    kept = keyed.join(keys, keyed["time_id"].eqNullSafe(keys["known_time_id"]), "left_semi")
    return kept.withColumn("time_id", known_key("time_id"))


def readings_by_own_hour(staged_readings: DataFrame, period: Period) -> DataFrame:
    """Staged readings of the period with their hour key, judged by their own date and hour.

    Every such reading puts its hour into the time dimension, so these are the rows that
    ``keyed_readings`` keeps once the dimension is complete. Streams use this form, because the
    dimension of data still arriving is not known yet.
    """
    kept = filter_period(staged_readings, period).where(valid_hour("hour"))
    return kept.withColumn("time_id", time_key_of_reading()).withColumn("time_id", known_key("time_id"))


def fact_temperatures(
    staged_readings: DataFrame,
    times: DataFrame,
    locations: DataFrame,
    period: Period = JULY_2018,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Readings keyed to their hour and fanned out to each distinct zone of their code.

    ``also`` names further columns to keep.
    """
    kept = keyed_readings(staged_readings, times, period)
    fanned = kept.join(location_pairs(locations), "nta_code", "inner")
    return _with_known_keys(fanned, (*TEMPERATURE_FACT_COLUMNS, *also), "time_id")


def fact_temperatures_compat(
    staged_readings: DataFrame,
    times: DataFrame,
    locations: DataFrame,
    period: Period = JULY_2018,
) -> DataFrame:
    """Temperature fact with the legacy joins: year ignored, every bridge row joined."""
    _require_single_month(period)
    hours = broadcast_times(
        times.select(
            F.col("month").alias("t_m"),
            F.col("day").alias("t_d"),
            F.col("hour").alias("t_h"),
            "time_id",
        ),
        period,
    )
    keyed = staged_readings.join(
        hours,
        F.col("month").eqNullSafe(F.col("t_m"))
        & F.col("day").eqNullSafe(F.col("t_d"))
        & F.col("hour").eqNullSafe(F.col("t_h")),
        "inner",
    )
    bridge = broadcast_if_small(locations.select("nta_code", "location_id"))
    fanned = keyed.join(bridge, "nta_code", "inner")
    return _with_known_keys(fanned, TEMPERATURE_FACT_COLUMNS, "time_id")
