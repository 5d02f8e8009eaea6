"""Questions over the star: how taxi demand relates to air temperature, zone by zone and hour by hour.

Every query aggregates each fact on its own keys **before** the facts meet, so a trip is never
multiplied by the readings of its hour. Aggregations are partial (map-side) first, which also
absorbs skew: a zone holding a large share of the trips still sends one row per hour from each
task. The aggregated sides are bounded by hours of the period x zones, so their join is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.keys import key_date
from tripmart.functions.missing import valid_or_null
from tripmart.operators.joins import broadcast_if_small, broadcast_times
from tripmart.settings import JULY_2018, Period


def hourly_trip_counts(trips: DataFrame) -> DataFrame:
    """Pickups per (hour key, pickup zone); a NULL zone is its own group."""
    return trips.groupBy("PU_date_id", "PU_location_id").agg(F.count(F.lit(1)).alias("trips"))


def avg_temp_per_location_hour(temperatures: DataFrame) -> DataFrame:
    """Fact rows, valid readings and mean air temperature per (hour key, zone)."""
    valid = valid_or_null("air_temp")
    return temperatures.groupBy("time_id", "location_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(valid).alias("valid_readings"),
        F.avg(valid).alias("avg_temp"),
    )


def demand_temperature_panel(temperatures: DataFrame, trips: DataFrame) -> DataFrame:
    """Per location-hour with a valid temperature: mean temperature and pickups (0 if none).

    Both sides are grouped on the same two keys, so they arrive hash-partitioned alike and the
    join needs no further shuffle.
    """
    temps = (
        temperatures.where(F.col("air_temp").isNotNull() & ~F.isnan("air_temp"))
        .groupBy("time_id", "location_id")
        .agg(F.avg("air_temp").alias("avg_temp"))
    )
    pickups = hourly_trip_counts(
        trips.where(F.col("PU_location_id").isNotNull())
    ).withColumnsRenamed({"PU_date_id": "time_id", "PU_location_id": "location_id"})
    return temps.join(pickups, ["time_id", "location_id"], "left").select(
        "time_id",
        "location_id",
        "avg_temp",
        F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
    )


def temperature_band(avg_temp: str = "avg_temp", width: int = 5):
    return (F.floor(F.col(avg_temp) / width) * width).cast("long")


def demand_by_temperature_band(panel: DataFrame, width: int = 5) -> DataFrame:
    """Location-hours and pickups per temperature band of ``width`` degrees."""
    return (
        panel.withColumn("temp_band", temperature_band(width=width))
        .groupBy("temp_band")
        .agg(
            F.count(F.lit(1)).alias("location_hours"),
            F.sum("trips").cast("long").alias("trips"),
        )
    )


def demand_by_temperature_band_borough(
    panel: DataFrame, zones: DataFrame, width: int = 5
) -> DataFrame:
    """Temperature-band demand split by the borough of the pickup zone."""
    boroughs = broadcast_if_small(zones.select("location_id", "boro_name"))
    return (
        panel.join(boroughs, "location_id", "left")
        .withColumn("temp_band", temperature_band(width=width))
        .groupBy("boro_name", "temp_band")
        .agg(
            F.count(F.lit(1)).alias("location_hours"),
            F.sum("trips").cast("long").alias("trips"),
        )
    )


def _varies(column: str):
    return F.min(column) < F.max(column)


def demand_temperature_correlation(panel: DataFrame) -> DataFrame:
    """Pearson correlation of hourly pickups and mean temperature, per zone.

    Built from population co-moments, which Spark accumulates in a numerically stable way;
    NULL when a zone has fewer than two location-hours or either variable is constant.
    """
    stats = panel.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("location_hours"),
        F.covar_pop("avg_temp", "trips").alias("cov"),
        F.var_pop("avg_temp").alias("var_t"),
        F.var_pop("trips").alias("var_n"),
        _varies("avg_temp").alias("t_varies"),
        _varies("trips").alias("n_varies"),
    )
    defined = (F.col("location_hours") >= 2) & F.col("t_varies") & F.col("n_varies")
    correlation = F.try_divide(F.col("cov"), F.sqrt(F.col("var_t") * F.col("var_n")))
    return stats.select(
        "location_id",
        "location_hours",
        F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), correlation)))
        .cast("double")
        .alias("correlation"),
    )


def demand_temperature_regression(panel: DataFrame) -> DataFrame:
    """Least-squares line trips = intercept + slope * avg_temp over all location-hours.

    One global aggregation with partial aggregates per task; r2 is the squared correlation,
    which equals 1 - SSres / SStot for a fitted simple linear model.
    """
    stats = panel.agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("avg_temp", "trips").alias("cov"),
        F.var_pop("avg_temp").alias("var_t"),
        F.var_pop("trips").alias("var_n"),
        F.avg("avg_temp").alias("mean_t"),
        F.avg("trips").alias("mean_n"),
        _varies("avg_temp").alias("t_varies"),
        _varies("trips").alias("n_varies"),
    )
    fit = (F.col("n") >= 2) & F.coalesce(F.col("t_varies"), F.lit(False))
    slope = F.try_divide(F.col("cov"), F.col("var_t"))
    r2 = F.try_divide(F.col("cov") * F.col("cov"), F.col("var_t") * F.col("var_n"))
    return stats.select(
        F.col("n").cast("long").alias("n"),
        F.when(fit, F.col("mean_n") - slope * F.col("mean_t")).cast("double").alias("intercept"),
        F.when(fit, slope).cast("double").alias("slope"),
        F.when(fit & F.col("n_varies"), r2).cast("double").alias("r2"),
    )


def demand_by_weekday_hour(trips: DataFrame, times: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Pickups per (weekday, hour of day) next to the number of such days in the dimension."""
    per_hour = trips.groupBy("PU_date_id").agg(F.count(F.lit(1)).alias("n"))
    slots = broadcast_times(times.select("time_id", "weekday", "hour"), period)
    counted = slots.join(per_hour, slots["time_id"] == per_hour["PU_date_id"], "left")
    return counted.groupBy("weekday", "hour").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("trips"),
        F.count(F.lit(1)).alias("days"),
    )


def daily_demand_and_temperature(
    times: DataFrame, trips: DataFrame, temperatures: DataFrame
) -> DataFrame:
    """Per date of the dimension: pickups and mean valid air temperature of that date.

    No day is NULL. Comparing null-safely keeps Spark from checking that on every raw row.
    """
    days = times.select(F.make_date("year", "month", "day").alias("day")).distinct()
    pickups = (
        trips.groupBy("PU_date_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(key_date(F.col("PU_date_id")).alias("pickup_day"))
        .agg(F.sum("n").alias("trips"))
    )
    valid = valid_or_null("air_temp")
    temps = (
        temperatures.groupBy("time_id")
        .agg(F.sum(valid).alias("s"), F.count(valid).alias("c"))
        .groupBy(key_date(F.col("time_id")).alias("reading_day"))
        .agg(F.sum("s").alias("s"), F.sum("c").alias("c"))
    )
    return (
        days.join(pickups, F.col("day").eqNullSafe(F.col("pickup_day")), "left")
        .join(temps, F.col("day").eqNullSafe(F.col("reading_day")), "left")
        .select(
            "day",
            F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips"),
            F.when(F.col("c") > 0, F.col("s") / F.col("c")).alias("avg_temp"),
        )
    )


def revenue_by_pickup_zone(trips: DataFrame) -> DataFrame:
    """Trips and exact cent sums of fares, tips and totals per pickup zone."""

    def cents(column: str):
        value = F.when(F.col(column).isNotNull() & ~F.isnan(column), F.col(column))
        return F.coalesce(
            F.sum(F.round(value, 2).cast("decimal(18,2)")), F.lit(0).cast("decimal(18,2)")
        ).cast("decimal(18,2)")

    return trips.groupBy("PU_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        cents("fare_amount").alias("fare"),
        cents("tip_amount").alias("tips"),
        cents("total_amount").alias("total"),
    )


def od_trip_counts(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips and mean valid distance per zone pair."""
    return trips.groupBy("PU_location_id", "DO_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(valid_or_null("trip_distance")).alias("avg_distance"),
    )


def top_pickup_zones(trips: DataFrame, zones: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest pickup zones, ties to the smaller id, with their unsplit names.

    The per-zone counts are reduced to ``n`` rows by a per-task top-n before anything else;
    the rank window then runs over those ``n`` rows only.
    """
    counts = (
        trips.where(F.col("PU_location_id").isNotNull())
        .groupBy(F.col("PU_location_id").alias("location_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    top = counts.orderBy(F.desc("trips"), F.asc("location_id")).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("location_id")))
    )
    names = zones.select(
        "location_id", "boro_name", F.col("nta_name").alias("zone_name")
    ).dropDuplicates(["location_id"])
    return ranked.join(names, "location_id", "left").select(
        F.col("rank").cast("int").alias("rank"),
        "location_id",
        "boro_name",
        "zone_name",
        "trips",
    )


def temperature_by_borough_hour(keyed_readings: DataFrame) -> DataFrame:
    """Readings, distinct sensors and mean valid temperature per (borough text, hour key).

    Sensors are counted in two grouping steps, (borough, hour, sensor) then (borough, hour), so
    both steps aggregate map-side and no group is gathered whole into one task.
    """
    valid = valid_or_null("air_temp")
    per_sensor = keyed_readings.groupBy("boro_name", "time_id", "sensor_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(valid).alias("s"),
        F.count(valid).alias("c"),
    )
    return per_sensor.groupBy("boro_name", "time_id").agg(
        F.sum("readings").cast("long").alias("readings"),
        F.count("sensor_id").alias("sensors"),
        F.when(F.sum("c") > 0, F.sum("s") / F.sum("c")).alias("avg_temp"),
    )


def sensor_hour_coverage(period_readings: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Per sensor: readings, distinct reported hours, repeats and share of the period covered."""
    per_hour = period_readings.groupBy("sensor_id", "date", "hour").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_hour.groupBy("sensor_id").agg(
        F.sum("n").cast("long").alias("readings"),
        F.count(F.lit(1)).alias("hours"),
    ).select(
        "sensor_id",
        "readings",
        "hours",
        (F.col("readings") - F.col("hours")).alias("repeated"),
        (F.col("hours") / F.lit(float(period.hours))).alias("coverage"),
    )


def weekly_demand_temperature_elasticity(panel: DataFrame) -> DataFrame:
    """Per zone and week (Sunday to Saturday): relative change in pickups per degree.

    The slope of the least-squares line of pickups on temperature, divided by the mean pickups:
    0.02 means 2 percent more pickups per degree. It is NULL when the temperature is constant, a
    single location-hour included, or when there are no pickups. Infinite temperatures are left out.
    """
    date = key_date(F.col("time_id"))
    rows = panel.where(F.abs("avg_temp") != F.lit(float("inf"))).withColumn(
        "week_start", F.date_sub(date, F.dayofweek(date) - 1)
    )
    weeks = rows.groupBy("location_id", "week_start").agg(
        F.count(F.lit(1)).alias("location_hours"),
        F.avg("trips").alias("mean_trips"),
        (F.max("avg_temp") - F.min("avg_temp")).alias("spread"),
        (F.covar_pop("avg_temp", "trips")).alias("covariance"),
        F.var_pop("avg_temp").alias("variance"),
    )
    measurable = (F.col("spread") >= 1e-9) & (F.col("mean_trips") > 0)
    change = F.try_divide(F.try_divide("covariance", "variance"), F.col("mean_trips"))
    return weeks.select(
        "location_id", "week_start", "location_hours", "mean_trips",
        F.when(measurable, change).alias("change_per_degree"),
    )


def demand_lift_in_hot_hours(panel: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Per zone: mean pickups per location-hour at or above ``threshold`` degrees versus below.

    ``lift`` is the ratio of the two means, NULL when the zone has no cooler hour or no pickups
    in its cooler hours. One grouped pass over the panel.
    """
    hot = F.col("avg_temp") >= threshold
    stats = panel.groupBy("location_id").agg(
        F.count_if(hot).alias("hot_hours"),
        F.count_if(~hot).alias("other_hours"),
        F.avg(F.when(hot, F.col("trips"))).alias("hot_trips_per_hour"),
        F.avg(F.when(~hot, F.col("trips"))).alias("other_trips_per_hour"),
    )
    return stats.withColumn(
        "lift", F.try_divide(F.col("hot_trips_per_hour"), F.col("other_trips_per_hour"))
    )
