"""Demand over whole grids of zones and hours: complete panels, trips under way, and shifts in demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.hours import hour_number, hour_start, like_hour
from tripmart.functions.missing import valid_or_null
from tripmart.operators.analysis import hourly_trip_counts
from tripmart.operators.joins import broadcast_if_small
from tripmart.settings import JULY_2018, Period

# Distances from the usual demand that differ by less are equal.
LEAST_DRIFT = 1e-6


def complete_demand_panel(
    zones: DataFrame, times: DataFrame, panel: DataFrame, trips: DataFrame, borough_readings: DataFrame
) -> DataFrame:
    """Pickups and temperature for every zone and hour, with or without trips or sensors.

    The zone's own mean comes first, then the mean of all readings of its borough in that hour.
    ``borough_readings`` are readings with their hour key; borough names match whatever their case.
    """
    grid = times.select("time_id").crossJoin(
        broadcast_if_small(zones.select("location_id", F.upper("boro_name").alias("borough"))))
    pickups = hourly_trip_counts(trips).toDF("time_id", "location_id", "trips")
    own = panel.select("time_id", "location_id", F.col("avg_temp").alias("zone_temp"), F.lit(True).alias("has_sensor"))
    boroughs = borough_readings.groupBy("time_id", F.upper("boro_name").alias("borough")).agg(
        F.avg(valid_or_null("air_temp")).alias("borough_temp"))
    place = ["time_id", "location_id"]
    return (
        grid.join(pickups, place, "left").join(own, place, "left").join(boroughs, ["time_id", "borough"], "left")
        .select(
            "time_id", "location_id", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"),
            F.when(F.col("has_sensor"), F.col("zone_temp")).otherwise(F.col("borough_temp")).alias("avg_temp"),
            F.when(F.col("has_sensor"), "zone").when(F.col("borough_temp").isNotNull(), "borough").otherwise("none")
            .alias("temp_source"))
    )


def trips_under_way(staged_trips: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Per clock hour and pickup zone: trips under way, the most at one moment, and their minutes.

    Each pickup adds one trip and each drop-off takes one away. These steps are summed per second,
    then per hour, and only hourly sums are added up along the period, so that a busy zone is split
    over its hours. A trip of many days costs two steps, whatever its length.
    """
    begin, end = F.greatest("PU_date", period.start_lit()), F.least("DO_date", period.end_lit())
    steps = (
        staged_trips.where(F.col("DO_date") > F.col("PU_date"))
        .select("PU_location_id", begin.alias("begin"), end.alias("end")).where(F.col("end") > F.col("begin"))
        .select("PU_location_id", F.explode(F.array(
            F.struct(F.col("begin").alias("at"), F.lit(1).alias("step")),
            F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("event"))
        .select("PU_location_id", hour_number("event.at", period).alias("number"),
                (F.minute("event.at") * 60 + F.second("event.at")).alias("second"), "event.step")
    )
    seconds = steps.groupBy("PU_location_id", "number", "second").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("pickups"), F.count_if(F.col("step") < 0).alias("dropoffs"))
    in_hour = Window.partitionBy("PU_location_id", "number").orderBy("second")
    hours = seconds.withColumn("rise", F.sum("step").over(in_hour)).groupBy("PU_location_id", "number").agg(
        F.sum("step").alias("step"), F.max("rise").alias("rise"), F.sum("pickups").alias("pickups"),
        F.sum(F.col("step") * (3600 - F.col("second"))).alias("seconds"),
        F.sum(F.when(F.col("second") == 0, F.col("dropoffs")).otherwise(0)).alias("ended_before"),
        F.min("second").alias("first_second"))
    by_zone = Window.partitionBy("PU_location_id").orderBy("number")
    levels = hours.withColumns({
        "after": F.sum("step").over(by_zone), "next": F.coalesce(F.lead("number").over(by_zone), F.col("number") + 1)})
    levels = levels.withColumn("before", F.col("after") - F.col("step"))
    # Up to the next step, nothing changes from hour to hour.
    filled = levels.withColumn("hour", F.explode(F.sequence(F.col("number"), F.col("next") - 1)))
    changes = F.col("hour") == F.col("number")
    # The level before counts only if it lasts into the hour.
    peak = F.col("before") + F.when(F.col("first_second") == 0, F.col("rise")).otherwise(F.greatest("rise", F.lit(0)))
    return filled.select(
        hour_start(F.col("hour"), period).alias("hour"), "PU_location_id",
        F.when(changes, F.col("before") - F.col("ended_before") + F.col("pickups")).otherwise(F.col("after")).alias("trips"),
        F.when(changes, peak).otherwise(F.col("after")).alias("peak"),
        (F.when(changes, F.col("before") * 3600 + F.col("seconds")).otherwise(F.col("after") * 3600) / 60).alias("trip_minutes"),
    ).where(F.col("trips") > 0)


def demand_shifts(staged_trips: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Per pickup zone: the hour from which demand most clearly left its usual week.

    Pickups above or below the mean of like hours are added up along the period. The sum is furthest
    from zero where demand changes; a zone without any difference has strength 0 and no hour.
    """
    # The filter is on counts, since one on pickup times would repeat the text parse of every trip.
    number = F.when(period.contains(F.col("PU_date")), hour_number("PU_date", period))
    counts = (
        staged_trips.where(F.col("PU_location_id").isNotNull()).select("PU_location_id", number.alias("number"))
        .groupBy("PU_location_id", "number").agg(F.count("number").alias("pickups")).where("pickups > 0")
    )
    # A zone's counts, at most one for each hour, are laid out over the whole period without reading trips again.
    first = period.start.hour
    by_hour = F.map_from_entries(F.collect_list(F.struct("number", "pickups")))
    every_hour = F.transform(
        F.sequence(F.lit(first), F.lit(first + period.hours - 1)), lambda n: F.coalesce(F.col("by_hour")[n], F.lit(0)))
    grid = (
        counts.groupBy("PU_location_id").agg(by_hour.alias("by_hour"))
        .select("PU_location_id", F.posexplode(every_hour).alias("number", "pickups"))
        .withColumn("number", F.col("number") + first)
    )
    usual = F.avg("pickups").over(Window.partitionBy("PU_location_id", like_hour(F.col("number"), period)))
    so_far = Window.partitionBy("PU_location_id").orderBy("number")
    zone = Window.partitionBy("PU_location_id")
    hours = (
        grid.withColumn("usual", usual)
        .withColumns({"pickups_so_far": F.sum("pickups").over(so_far), "usual_so_far": F.sum("usual").over(so_far)})
        .withColumn("drift", F.abs(F.col("pickups_so_far") - F.col("usual_so_far")))
        .withColumns({"furthest": F.max("drift").over(zone), "all": F.sum("pickups").over(zone)})
    )
    shift = hours.where(F.col("drift") >= F.col("furthest") - LEAST_DRIFT).groupBy("PU_location_id").agg(
        F.min_by(F.struct("number", "pickups_so_far", "usual_so_far", "furthest", "all"), "number").alias("at"))
    moved = F.col("at.furthest") > LEAST_DRIFT
    return shift.select(
        "PU_location_id",
        F.when(moved, hour_start(F.col("at.number") + 1, period)).alias("shift_hour"),
        F.when(moved, F.try_divide("at.pickups_so_far", "at.usual_so_far")).alias("level_before"),
        # Over the whole period, usual and actual pickups are the same number.
        F.when(moved, F.try_divide(F.col("at.all") - F.col("at.pickups_so_far"), F.col("at.all") - F.col("at.usual_so_far"))).alias("level_after"),
        F.when(moved, F.col("at.furthest") / F.sqrt("at.all")).otherwise(0.0).alias("strength"),
    )
