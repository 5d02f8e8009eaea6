"""The two dimensions of the star: hours of the period and the zone-to-neighbourhood bridge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.keys import hour_key, hour_key_of_parts
from tripmart.operators.staging import filter_period, split_nta_names, split_zone_names, valid_hour
from tripmart.settings import JULY_2018, Period

TIMES_COLUMNS = ("year", "month", "day", "weekday", "hour", "time_id")
LOCATION_COLUMNS = ("location_id", "boro_name", "nta_code", "nta_name", "service_zone")


def dim_times(staged_readings: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """One row per hour of the period that has at least one reading.

    The distinct runs on (date, hour) only, so each map task emits at most one row per hour of
    the period before the shuffle; the key is arithmetic (``yyyyMMddHH``), so no window or
    generated id is needed and keys agree across tables and runs.
    """
    hours = (
        filter_period(staged_readings, period)
        .where(valid_hour("hour"))
        .select("date", "hour")
        .distinct()
    )
    return hours.select(
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.dayofweek("date").alias("weekday"),
        F.col("hour"),
        # Never NULL here (date and hour were checked); stated so that joins on the key infer
        # no IS NOT NULL filter that would repeat the date parse below the distinct.
        F.coalesce(hour_key("date", "hour"), F.lit(0).cast("long")).alias("time_id"),
    )


def period_hours(spark: SparkSession, period: Period = JULY_2018) -> DataFrame:
    """Every hour of the period as (time_id, day, hour), generated from the period bounds."""
    stamps = F.explode(
        F.sequence(
            period.start_lit(),
            period.end_lit() - F.expr("INTERVAL 1 HOUR"),
            F.expr("INTERVAL 1 HOUR"),
        )
    )
    hours = spark.range(1).select(stamps.alias("ts"))
    return hours.select(
        hour_key("ts").alias("time_id"),
        F.dayofmonth("ts").alias("day"),
        F.hour("ts").alias("hour"),
    )


def hours_without_readings(
    spark: SparkSession, times: DataFrame, period: Period = JULY_2018
) -> DataFrame:
    """Hours of the period missing from the time dimension; their trips cannot be keyed."""
    return period_hours(spark, period).join(times.select("time_id"), "time_id", "left_anti")


def match_locations(
    zones_split: DataFrame, ntas_split: DataFrame, match_borough: bool = False
) -> DataFrame:
    """Pairs of split zone names and split neighbourhood names that are exactly equal."""
    zones = zones_split.alias("z")
    ntas = ntas_split.alias("n")
    condition = F.col("z.nta_name") == F.col("n.nta_name")
    if match_borough:
        condition = condition & (F.col("z.boro_name") == F.col("n.boro_name"))
    return zones.join(ntas, condition, "inner").select(
        F.col("z.location_id").alias("location_id"),
        F.col("z.boro_name").alias("boro_name"),
        F.col("n.nta_code").alias("nta_code"),
        F.col("z.nta_name").alias("nta_name"),
        F.col("z.service_zone").alias("service_zone"),
    )


def dim_locations(
    zones: DataFrame,
    ntas: DataFrame,
    match_borough: bool = False,
    zone_delimiter: str = "/",
    nta_delimiter: str = "-",
) -> DataFrame:
    """Bridge of zone ids to neighbourhood codes by exact match of split names.

    A zone can have several rows; names in two boroughs cross-match unless ``match_borough``.
    """
    return match_locations(
        split_zone_names(zones, zone_delimiter),
        split_nta_names(ntas, nta_delimiter),
        match_borough,
    )


def time_key_of_reading(date: str = "date", hour: str = "hour"):
    """Hour key of a staged reading; NULL unless the hour is 0 to 23, so keys never alias."""
    return F.when(
        valid_hour(hour),
        hour_key_of_parts(F.year(date), F.month(date), F.dayofmonth(date), F.col(hour)),
    )
