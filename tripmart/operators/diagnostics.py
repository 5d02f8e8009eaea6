"""Where rows go: accounting for every raw row, name matching gaps and key integrity.

The joins in the star are inner joins on hour keys and names; a wrong format or an unmatched
name loses rows without any error. These queries make those losses visible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.keys import hour_key
from tripmart.functions.parsing import parse_date_time
from tripmart.operators.joins import broadcast_if_small, broadcast_times
from tripmart.operators.staging import valid_hour
from tripmart.settings import JULY_2018, Period


def _flag_keys(df: DataFrame, key: Column, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``key`` occurs in the one-column, duplicate-free ``keys``."""
    marked = keys.select(F.col(keys.columns[0]).alias(f"{flag}_key"), F.lit(True).alias(flag))
    joined = df.join(marked, key == F.col(f"{flag}_key"), "left")
    return joined.drop(f"{flag}_key").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def trip_drop_reasons(
    staged_trips: DataFrame, times: DataFrame, period: Period = JULY_2018
) -> DataFrame:
    """Every raw trip counted once: 'kept' or the first reason it left the fact."""
    keys = broadcast_times(times.select("time_id"), period)
    keyed = staged_trips.select(
        hour_key("PU_date").alias("pu"), hour_key("DO_date").alias("do")
    )
    flagged = _flag_keys(keyed, F.col("pu"), keys, "pu_known")
    flagged = _flag_keys(flagged, F.col("do"), keys, "do_known")
    reason = (
        F.when(F.col("pu").isNull() | F.col("do").isNull(), "unparsed_time")
        .when(~F.col("pu_known"), "pickup_hour_not_in_times")
        .when(~F.col("do_known"), "dropoff_hour_not_in_times")
        .otherwise("kept")
    )
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("trips"))


def reading_drop_reasons(
    staged_readings: DataFrame, locations: DataFrame, period: Period = JULY_2018
) -> DataFrame:
    """Every raw reading counted once: 'kept' or the first reason it is not in the fact."""
    codes = broadcast_if_small(locations.select("nta_code").distinct())
    flagged = _flag_keys(staged_readings, F.col("nta_code"), codes, "code_known")
    reason = (
        F.when(F.col("date").isNull(), "unparsed_date")
        .when(~F.coalesce(valid_hour("hour"), F.lit(False)), "invalid_hour")
        .when(~period.contains(F.col("date")), "outside_period")
        .when(~F.col("code_known"), "no_location")
        .otherwise("kept")
    )
    return flagged.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("readings"))


def unparsed_trip_rows(raw_trips: DataFrame) -> DataFrame:
    """Raw trip rows whose pickup or drop-off text does not parse, with which side failed."""
    pu_bad = parse_date_time("PU_date").isNull()
    do_bad = parse_date_time("DO_date").isNull()
    reason = F.when(pu_bad & do_bad, "both").when(pu_bad, "pickup").otherwise("dropoff")
    return raw_trips.where(pu_bad | do_bad).withColumn("reason", reason)


def unmatched_zones(zones: DataFrame, locations: DataFrame) -> DataFrame:
    """Zones with no location row; a zone with a NULL name is always among them."""
    matched = broadcast_if_small(locations.select("location_id").distinct())
    return zones.join(matched, "location_id", "left_anti")


def unmatched_nta_codes(ntas: DataFrame, locations: DataFrame) -> DataFrame:
    """Neighbourhood rows whose code appears in no location row, with the unsplit name."""
    matched = broadcast_if_small(locations.select("nta_code").distinct())
    return ntas.join(matched, "nta_code", "left_anti").select("boro_name", "nta_code", "nta_name")


def zone_name_match_gain(zones: DataFrame, ntas: DataFrame, locations: DataFrame) -> DataFrame:
    """Matching pairs and zones with whole names versus split names."""
    whole = zones.alias("z").join(
        ntas.alias("n"), F.col("z.nta_name") == F.col("n.nta_name"), "inner"
    )
    unsplit = whole.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct(F.col("z.location_id")).alias("zones"),
    ).select(F.lit("unsplit").alias("method"), "pairs", "zones")
    split = locations.agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("location_id").alias("zones")
    ).select(F.lit("split").alias("method"), "pairs", "zones")
    return unsplit.unionByName(split)


def duplicate_location_ids(locations: DataFrame) -> DataFrame:
    """Zone ids with more than one location row, which multiply totals when joined."""
    return (
        locations.groupBy("location_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("nta_code").alias("n_codes"))
        .where(F.col("n_rows") > 1)
    )


def star_key_integrity(
    times: DataFrame,
    locations: DataFrame,
    trips: DataFrame,
    temperatures: DataFrame,
    period: Period = JULY_2018,
) -> DataFrame:
    """Fact rows whose keys have no dimension row, one count per key of the star.

    Each fact is read once: its keys are flagged by broadcast lookups and all checks of that
    fact are counted in a single aggregation.
    """
    time_ids = broadcast_times(times.select("time_id"), period)
    location_ids = broadcast_if_small(locations.select("location_id").distinct())

    t = _flag_keys(trips, F.col("PU_date_id"), time_ids, "pu_time")
    t = _flag_keys(t, F.col("DO_date_id"), time_ids, "do_time")
    t = _flag_keys(t, F.col("PU_location_id"), location_ids, "pu_loc")
    t = _flag_keys(t, F.col("DO_location_id"), location_ids, "do_loc")
    trip_counts = t.agg(
        F.count_if(~F.col("pu_time")).alias("trip_pickup_time"),
        F.count_if(~F.col("do_time")).alias("trip_dropoff_time"),
        F.count_if(~F.col("pu_loc")).alias("trip_pickup_location"),
        F.count_if(~F.col("do_loc")).alias("trip_dropoff_location"),
    )
    m = _flag_keys(temperatures, F.col("time_id"), time_ids, "time_known")
    m = _flag_keys(m, F.col("location_id"), location_ids, "loc_known")
    temp_counts = m.agg(
        F.count_if(~F.col("time_known")).alias("temperature_time"),
        F.count_if(~F.col("loc_known")).alias("temperature_location"),
    )

    def as_rows(counts: DataFrame) -> DataFrame:
        return counts.unpivot(
            ids=[], values=counts.columns, variableColumnName="check_name", valueColumnName="v"
        ).select("check_name", F.col("v").cast("long").alias("violations"))

    return as_rows(trip_counts).unionByName(as_rows(temp_counts))


def trips_unknown_locations(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per (role, zone id) where the id is NULL or has no location row.

    Each trip is read once and yields its pickup and drop-off ids as two role rows, which are
    anti-joined against the (broadcast) known ids and counted map-side.
    """
    known = broadcast_if_small(locations.select("location_id").distinct())
    roles = trips.select(
        F.explode(
            F.array(
                F.struct(F.lit("pickup").alias("role"), F.col("PU_location_id").alias("location_id")),
                F.struct(F.lit("dropoff").alias("role"), F.col("DO_location_id").alias("location_id")),
            )
        ).alias("r")
    ).select("r.role", "r.location_id")
    unknown = roles.join(known, "location_id", "left_anti")
    return unknown.groupBy("role", "location_id").agg(F.count(F.lit(1)).alias("trips"))


def repeated_rows(table_name: str, table: DataFrame) -> DataFrame:
    """Row count, distinct rows (NULL equals NULL, NaN equals NaN) and exact repeats.

    The distinct is a hash aggregate over whole rows: copies are merged map-side first, so a
    row repeated very often costs one shuffled row per task, not one per copy.
    """
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.sum("copies").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        "distinct_rows",
        (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows")).cast("long").alias(
            "repeated"
        ),
    )
