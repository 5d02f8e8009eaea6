"""Sensor upkeep: find faulty sensors by their neighbours, and fill short gaps in their series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.hours import hour_number, hour_start
from tripmart.operators.staging import filter_period, valid_hour
from tripmart.settings import JULY_2018, Period

LEAST_SENSORS = 3
FAULT_SCORE = 4.0
LONGEST_GAP = 3
# Values around the middle that an approximate median leaves to be ordered exactly, as a share of all.
BRACKET = 0.001
ACCURACY = 10_000


def finite_readings(staged_readings: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Readings of the period with a real hour and a finite temperature."""
    return filter_period(staged_readings, period).where(valid_hour("hour") & (F.abs("air_temp") < float("inf")))


def exact_medians(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact ``median`` of ``value`` per ``group``, for groups too large for one task.

    An approximate pass finds two values with the middle surely between them. Only the distinct
    values in between are ordered; those below are counted.
    """
    around = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, [0.5 - BRACKET / 2, 0.5 + BRACKET / 2], ACCURACY).alias("around"))
    value_counts = df.join(around, group).groupBy(
        group, F.when(F.col(value) >= F.col("around")[0], F.col(value)).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.first("rows").alias("rows"), F.first("around").alias("around"))
    kept = value_counts.where("value IS NULL OR value <= around[1]")
    up_to = F.sum("n").over(Window.partitionBy(group).orderBy(F.asc_nulls_first("value")))
    ranked = kept.withColumn("up_to", up_to)
    low, high = F.floor((F.col("rows") + 1) / 2), F.floor(F.col("rows") / 2) + 1
    return ranked.groupBy(group).agg(
        ((F.min(F.when(F.col("up_to") >= low, F.col("value"))) + F.min(F.when(F.col("up_to") >= high, F.col("value")))) / 2)
        .alias("median"))


def faulty_sensors(staged_readings: DataFrame, period: Period = JULY_2018, most: float = FAULT_SCORE) -> DataFrame:
    """Per sensor and borough: how far it reads from its borough's hourly median, next to other sensors.

    ``score`` is the sensor's median distance over that of the whole borough, so a sensor that is
    off, stuck or erratic stands out whatever the weather. Hours with fewer than three sensors
    have no middle to compare with and are left out.
    """
    hourly = (
        finite_readings(staged_readings, period).where(F.col("boro_name").isNotNull())
        .groupBy(F.upper("boro_name").alias("boro_name"), "date", "hour", "sensor_id").agg(F.avg("air_temp").alias("temp"))
    )
    middle = hourly.groupBy("boro_name", "date", "hour").agg(
        F.count(F.lit(1)).alias("sensors"), F.median("temp").alias("middle")).where(F.col("sensors") >= LEAST_SENSORS)
    distances = hourly.join(middle, ["boro_name", "date", "hour"]).select(
        "boro_name", "sensor_id", F.abs(F.col("temp") - F.col("middle")).alias("distance"))
    usual = exact_medians(distances, "boro_name", "distance")
    score = F.when(F.col("median") >= 1e-9, F.col("own") / F.col("median"))
    return (
        distances.groupBy("sensor_id", "boro_name").agg(F.count(F.lit(1)).alias("hours"), F.median("distance").alias("own"))
        .join(usual, "boro_name").select("sensor_id", "boro_name", "hours", score.alias("score"))
        .withColumn("faulty", F.col("score") > most)
    )


def fill_sensor_gaps(staged_readings: DataFrame, period: Period = JULY_2018, longest: int = LONGEST_GAP) -> DataFrame:
    """One row per sensor and clock hour from its first to its last reading.

    Gaps of up to ``longest`` hours lie on the line between the readings around them and are marked
    'filled'; longer ones stay 'open', without a temperature.
    """
    measured = finite_readings(staged_readings, period).groupBy(
        "sensor_id", hour_number("date", period, "hour").alias("number")).agg(F.avg("air_temp").alias("temp"))
    by_sensor = Window.partitionBy("sensor_id").orderBy("number")
    ahead = measured.withColumns({"next": F.lead("number").over(by_sensor), "next_temp": F.lead("temp").over(by_sensor)})
    steps = F.coalesce(F.col("next") - F.col("number"), F.lit(1))
    hours = ahead.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(0), F.col("steps") - 1)))
    filled = F.col("steps") - 1 <= longest
    share = F.col("step") / F.col("steps")
    return hours.select(
        "sensor_id", hour_start(F.col("number") + F.col("step"), period).alias("hour"),
        F.when(F.col("step") == 0, F.col("temp")).when(filled, F.col("temp") * (1 - share) + F.col("next_temp") * share).alias("air_temp"),
        F.when(F.col("step") == 0, "measured").when(filled, "filled").otherwise("open").alias("source"))
