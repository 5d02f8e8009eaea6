"""How pickups answer to heat once the daily and weekly rhythm of demand is taken out.

Location-hours of one zone that fall on the same weekday and hour of day are like hours. Comparing
like hours only, a least-squares slope with a free level per set of like hours needs no more than
grouped sums of squares and products, so each analysis is a few small aggregations over the panel.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.hours import hour_number_of_key, like_hour
from tripmart.settings import JULY_2018, Period

# Temperatures that differ by less are constant.
LEAST_SPREAD = 1e-9
LIKE_HOURS = ("location_id", "like_hour")


def with_like_hours(panel: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Location-hours with a finite temperature, their hour number and their place in the week."""
    number = hour_number_of_key(F.col("time_id"), period)
    return panel.where(F.abs("avg_temp") < float("inf")).withColumn("hour_number", number).withColumn(
        "like_hour", like_hour(F.col("hour_number"), period))


def _products(x: str, y: str) -> Column:
    """Sum over the group of both columns' distances from their means, multiplied."""
    return F.count(F.lit(1)) * F.covar_pop(x, y)


def _like_hour_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*LIKE_HOURS).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("avg_temp").alias("mean_temp"),
        F.avg("trips").alias("mean_trips"),
        (F.max("avg_temp") - F.min("avg_temp") >= LEAST_SPREAD).alias("varies"),
        _products("avg_temp", "avg_temp").alias("temp_squares"),
        _products("avg_temp", "trips").alias("products"),
    )


def _slope(products: Column | str, squares: Column | str, measurable: Column) -> Column:
    return F.when(measurable, F.try_divide(products, squares))


def temperature_effect_like_hours(panel: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Per zone: change in pickups per degree between like hours.

    NULL where the temperature is the same in all like hours of every set.
    """
    return _like_hour_sums(with_like_hours(panel, period)).groupBy("location_id").agg(
        F.sum("n").alias("location_hours"),
        _slope(F.sum("products"), F.sum("temp_squares"), F.bool_or("varies")).alias("trips_per_degree"),
    )


def heat_effect_margin(panel: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Per zone: the effect between like hours and its standard error, leaving out one day at a time.

    Taking a location-hour out of its set changes the set's sums by a known amount, so the slopes
    without each day follow from one pass, without fitting every zone once per day.
    """
    by_set = Window.partitionBy(*LIKE_HOURS)
    whole = by_set.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rising = whole.orderBy(F.asc("avg_temp"), F.asc("hour_number"))
    falling = whole.orderBy(F.desc("avg_temp"), F.desc("hour_number"))
    rows = with_like_hours(panel, period).withColumns({
        "n": F.count(F.lit(1)).over(by_set),
        "temp": F.col("avg_temp") - F.avg("avg_temp").over(by_set),
        "more": F.col("trips") - F.avg("trips").over(by_set),
        "lowest": F.first("hour_number").over(rising), "highest": F.first("hour_number").over(falling),
        "low": F.first("avg_temp").over(rising), "high": F.first("avg_temp").over(falling),
        "next_low": F.nth_value("avg_temp", 2).over(rising), "next_high": F.nth_value("avg_temp", 2).over(falling),
    })
    # What the set's other hours vary by.
    spread = (F.when(F.col("hour_number") == F.col("highest"), F.col("next_high")).otherwise(F.col("high"))
              - F.when(F.col("hour_number") == F.col("lowest"), F.col("next_low")).otherwise(F.col("low")))
    weight = F.coalesce(F.try_divide("n", F.col("n") - 1), F.lit(0))
    days = rows.groupBy("location_id", F.floor(F.col("hour_number") / 24).alias("day")).agg(
        F.sum(F.col("temp") * F.col("temp")).alias("squares"),
        F.sum(F.col("temp") * F.col("more")).alias("products"),
        F.sum(weight * F.col("temp") * F.col("temp")).alias("lost_squares"),
        F.sum(weight * F.col("temp") * F.col("more")).alias("lost_products"),
        F.sum(F.when(F.col("high") - F.col("low") >= LEAST_SPREAD, 1 / F.col("n")).otherwise(0)).alias("varying_sets"),
        F.count_if(F.col("high") - F.col("low") >= LEAST_SPREAD).alias("varying_here"),
        F.count_if(spread >= LEAST_SPREAD).alias("varying_still"),
    )
    zone = Window.partitionBy("location_id")
    totals = days.withColumns({c: F.sum(c).over(zone) for c in ("squares", "products", "varying_sets")})
    others_vary = F.round("varying_sets") - F.col("varying_here") + F.col("varying_still") > 0
    without = _slope(F.col("products") - F.col("lost_products"), F.col("squares") - F.col("lost_squares"), others_vary)
    return totals.withColumn("without", without).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("days"),
        _slope(F.first("products"), F.first("squares"), F.round(F.first("varying_sets")) > 0).alias("trips_per_degree"),
        F.when((F.count(F.lit(1)) >= 2) & (F.count("without") == F.count(F.lit(1))),
               F.sqrt((F.count(F.lit(1)) - 1) * F.var_pop("without"))).alias("standard_error"),
    ).withColumn("standard_error", F.when(F.col("trips_per_degree").isNotNull(), F.col("standard_error")))


def lagged_heat_effect(panel: DataFrame, lags: int = 3, period: Period = JULY_2018) -> DataFrame:
    """Change in pickups per degree of the current and each of the ``lags`` previous hours' temperature.

    One fit over all zones, with a free level per zone, weekday and hour of day. Only location-hours
    whose zone has all earlier hours count. The equations' few coefficients are summed by Spark and
    solved here; all effects are NULL if the solution is not unique.
    """
    by_zone = Window.partitionBy("location_id").orderBy("hour_number")
    names = [f"temp_{lag}" for lag in range(lags + 1)]
    rows = with_like_hours(panel, period).withColumns({
        name: F.first("avg_temp").over(by_zone.rangeBetween(-lag, -lag)) for lag, name in enumerate(names)})
    rows = rows.where(reduce(lambda a, b: a & b, (F.col(name).isNotNull() for name in names)))
    pairs = [(a, b) for i, a in enumerate(names) for b in [*names[i:], "trips"]]
    sets = rows.groupBy(*LIKE_HOURS).agg(
        F.count(F.lit(1)).alias("n"), *(_products(a, b).alias(f"{a}_{b}") for a, b in pairs))
    sums = sets.agg(F.sum("n").alias("n"), *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a, b in pairs)).first()
    counted = sums["n"] or 0
    effects = [None] * (lags + 1)
    if counted:
        matrix = np.array([[sums[f"{min(a, b)}_{max(a, b)}"] for b in names] for a in names])
        scale = np.sqrt(np.maximum(np.diag(matrix), 0))
        if (scale > LEAST_SPREAD).all():
            scaled = matrix / np.outer(scale, scale)
            if np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) == len(names):
                right = np.array([sums[f"{a}_trips"] for a in names])
                effects = [float(x) for x in np.linalg.solve(scaled, right / scale) / scale]
    return panel.sparkSession.createDataFrame(
        [(lag, counted, effect) for lag, effect in enumerate(effects)],
        "lag_hours int, location_hours bigint, trips_per_degree double")


def demand_factor_shares(panel: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Share of the variation in hourly pickups that goes with the zone, the weekly rhythm and heat.

    Trips are described by one mean, then a mean per zone, then one per set of like hours, then with
    a slope on temperature per zone. Each factor's share is the squared error that its step removes.
    """
    rows = with_like_hours(panel, period)
    trips, squares = F.col("trips").cast("double"), (F.col("trips") * F.col("trips")).cast("double")
    sets = _like_hour_sums(rows.select(*LIKE_HOURS, "avg_temp", "trips")).join(
        rows.groupBy(*LIKE_HOURS).agg(F.sum(trips).alias("sum"), F.sum(squares).alias("sum_squares")), [*LIKE_HOURS])
    error = F.sum("sum_squares") - F.sum("sum") * F.sum("sum") / F.sum("n")
    own_error = F.col("sum_squares") - F.col("sum") * F.col("sum") / F.col("n")
    zones = sets.groupBy("location_id").agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"), F.sum("sum_squares").alias("sum_squares"),
        F.count(F.lit(1)).alias("sets"), error.alias("zone_error"), F.sum(own_error).alias("set_error"),
        F.bool_or("varies").alias("fitted"), F.sum("products").alias("products"), F.sum("temp_squares").alias("temp_squares"),
    )
    explained = F.when(F.col("fitted"), F.col("products") * F.col("products") / F.col("temp_squares")).otherwise(0.0)
    total = zones.agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("zones"), F.sum("sets").alias("sets"), F.count_if("fitted").alias("slopes"),
        error.alias("error"), F.sum("zone_error").alias("zone_error"), F.sum("set_error").alias("set_error"),
        F.sum(explained).alias("explained"),
    ).where("n > 0")
    steps = {
        "zone": ("error - zone_error", "zones - 1"), "weekly_rhythm": ("zone_error - set_error", "sets - zones"),
        "temperature": ("explained", "slopes"), "rest": ("set_error - explained", "n - sets - slopes"),
    }
    listed = F.array(*(
        F.struct(F.lit(factor).alias("factor"), F.expr(f"IF(error > 1e-9, ({removed}) / error, NULL)").alias("share"),
                 F.expr(values).cast("long").alias("free_values"))
        for factor, (removed, values) in steps.items()))
    return total.select(F.inline(listed))
