"""Structured Streaming versions of the star build and of hourly demand.

Sources are folders of Parquet files read in arrival order, a few at a time. Lookups are
built in batch and held fixed; a streamed reading counts by its own date and hour, so readings of
hours never seen before are kept. The final output equals the batch result.

Exactly-once: every query keeps its progress in a checkpoint folder. The fact streams append
to file sinks whose commit log makes a replayed batch invisible twice; the aggregating streams
keep their running counts in the state store and rewrite their (bounded) result table each
batch, so replaying a batch after a restart rewrites the same content. No watermark is used:
state is bounded by the hours of the period x zones, and late rows must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripmart.functions.missing import is_valid_number
from tripmart.operators.dimensions import period_hours
from tripmart.operators.facts import (
    TEMPERATURE_FACT_COLUMNS,
    fact_trips,
    location_pairs,
    readings_by_own_hour,
)
from tripmart.operators.joins import broadcast_times
from tripmart.operators.staging import stage_readings, stage_trips
from tripmart.plans.sinks import is_folder
from tripmart.settings import JULY_2018, Period
from tripmart.sources.readers import bind_by_position

# Bytes of the files that one batch of a whole table reads; each batch has a fixed cost.
BATCH_SIZE = 1 << 30


def read_file_stream(
    spark: SparkSession,
    folder: str,
    declared: StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (oldest first) as a stream bound to ``declared``.

    The files' own schema is taken from their footers; columns are then bound by position. With
    ``files_per_batch=None`` a batch takes files up to ``BATCH_SIZE`` together.
    """
    physical = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    batch = ("maxBytesPerTrigger", BATCH_SIZE) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = (
        spark.readStream.schema(physical)
        .option("pathGlobFilter", pattern)
        .option(*batch)
        .option("latestFirst", False)
        .parquet(folder)
    )
    return bind_by_position(stream, declared)


def read_table_stream(spark: SparkSession, folder: str, table: str, declared: StructType) -> DataFrame:
    """One Parquet table below ``folder`` as a stream, be it a single file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{table}.parquet"
    if is_folder(spark, path):
        return read_file_stream(spark, path, declared, files_per_batch=None)
    return read_file_stream(spark, folder, declared, f"{table}.parquet", files_per_batch=None)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_trip_fact_stream(
    trips_stream: DataFrame,
    times: DataFrame,
    output: str,
    checkpoint: str,
    period: Period = JULY_2018,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each arriving trip, keyed as in the batch trip fact, to Parquet at ``output``."""
    fact = fact_trips(stage_trips(trips_stream), times, period)
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def start_temperature_fact_stream(
    readings_stream: DataFrame,
    locations: DataFrame,
    output: str,
    checkpoint: str,
    period: Period = JULY_2018,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each arriving reading, keyed and fanned out as in the batch fact, to ``output``."""
    readings = readings_by_own_hour(stage_readings(readings_stream), period)
    fact = readings.join(location_pairs(locations), "nta_code").select(*TEMPERATURE_FACT_COLUMNS)
    writer = (
        fact.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def _rewrite_to(output: str):
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    return write_batch


def start_hourly_demand_stream(
    trips_stream: DataFrame,
    output: str,
    checkpoint: str,
    period: Period = JULY_2018,
    available_now: bool = True,
) -> StreamingQuery:
    """Running pickups per (pickup hour, zone) for pickups in the period, whatever the drop-off."""
    staged = stage_trips(trips_stream).where(period.contains(F.col("PU_date")))
    pickup_hour = F.make_timestamp_ntz(
        F.year("PU_date"), F.month("PU_date"), F.dayofmonth("PU_date"), F.hour("PU_date"),
        F.lit(0), F.lit(0),
    )
    counts = staged.groupBy(pickup_hour.alias("pickup_hour"), "PU_location_id").agg(
        F.count(F.lit(1)).alias("trips")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_rewrite_to(output))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def start_demand_temperature_stream(
    trips_stream: DataFrame,
    readings_stream: DataFrame,
    locations: DataFrame,
    output: str,
    checkpoint: str,
    period: Period = JULY_2018,
    available_now: bool = True,
) -> StreamingQuery:
    """Running totals of two streams, in either arrival order, for ``read_demand_temperature``.

    Both streams are reduced to one shape and aggregated together. A trip counts only if some
    reading, perhaps one still to come, is of its drop-off hour. Trips are therefore totalled per
    pickup hour, zone and drop-off hour, and readings per hour and zone with no drop-off hour.
    Readings without a zone stay as rows too, because they also prove that their hour was observed.
    """
    hours = period_hours(trips_stream.sparkSession, period)
    trips = fact_trips(stage_trips(trips_stream), hours, period)
    pickups = trips.where(F.col("PU_location_id").isNotNull()).select(
        F.col("PU_date_id").alias("time_id"),
        F.col("PU_location_id").alias("location_id"),
        F.col("DO_date_id").alias("dropoff_time_id"),
        F.lit(1).cast("long").alias("trips"),
        F.lit(0.0).alias("temp_sum"),
        F.lit(0).cast("long").alias("temp_n"),
    )
    pairs = location_pairs(locations).withColumn("has_zone", F.lit(True))
    readings = readings_by_own_hour(stage_readings(readings_stream), period)
    valid = F.col("has_zone").isNotNull() & is_valid_number("air_temp")
    temperatures = readings.join(pairs, "nta_code", "left").select(
        "time_id",
        "location_id",
        F.lit(None).cast("long").alias("dropoff_time_id"),
        F.lit(0).cast("long").alias("trips"),
        F.when(valid, F.col("air_temp")).otherwise(F.lit(0.0)).alias("temp_sum"),
        F.when(valid, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("temp_n"),
    )
    totals = pickups.unionByName(temperatures).groupBy("time_id", "location_id", "dropoff_time_id").agg(
        F.sum("trips").alias("trips"),
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_n").alias("temp_n"),
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(_rewrite_to(output))
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_demand_temperature(
    spark: SparkSession, output: str, period: Period = JULY_2018
) -> DataFrame:
    """Location-hours with a valid temperature, and their pickups whose drop-off hour was observed."""
    totals = spark.read.parquet(output)
    of_readings = F.col("dropoff_time_id").isNull()
    observed = totals.where(of_readings).select(F.col("time_id").alias("dropoff_time_id")).distinct()
    trips = (
        totals.where(~of_readings)
        .join(broadcast_times(observed, period), "dropoff_time_id", "left_semi")
        .groupBy("time_id", "location_id")
        .agg(F.sum("trips").alias("trips"))
    )
    temperatures = totals.where(of_readings & (F.col("temp_n") > 0))
    return temperatures.drop("trips").join(trips, ["time_id", "location_id"], "left").select(
        "time_id",
        "location_id",
        (F.col("temp_sum") / F.col("temp_n")).alias("avg_temp"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
    )
