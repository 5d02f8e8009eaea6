"""A star without missing values and repeated source rows, with everything set aside kept for inspection.

Layout under the output root: ``clean/<table>`` holds the star, ``quarantine/<table>`` the rows with
missing cells and the names of their empty columns, ``report`` the numbers of the run's report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.missing import is_missing
from tripmart.operators.dimensions import dim_locations, dim_times
from tripmart.operators.facts import fact_temperatures, fact_trips
from tripmart.operators.quality import QualityGateError
from tripmart.operators.staging import stage_readings, stage_trips
from tripmart.plans.sinks import write_partitioned
from tripmart.settings import JULY_2018, Period
from tripmart.sources.readers import RawInputs

# Trips get one folder per pickup zone, not one per pair of zones.
CLEAN_LAYOUT = {"times": (), "locations": (), "trips": ("PU_location_id",), "temperatures": ("location_id",)}

# How often a fact's source row occurs.
COPIES = "copies"


def missing_columns(table: DataFrame):
    """Names of a row's columns without a value: NULL, or NaN in a floating column."""
    names = F.array(*(F.when(is_missing(f.name, f.dataType), F.lit(f.name)) for f in table.schema))
    return F.array_compact(names)


def _counted(table: DataFrame) -> DataFrame:
    """Each distinct row once, with the number of times it occurs."""
    return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias(COPIES))


def build_clean_star(
    spark: SparkSession, raw: RawInputs, output_root: str, period: Period = JULY_2018, fail_on_missing_hours: bool = True
) -> DataFrame:
    """Write the clean star of ``period`` and its quarantine; one report row per table.

    Repeated trip and reading rows count once. Missing values never fail the run. An hour of the
    period without readings does: ``QualityGateError`` is raised after everything is written.

    Trips are read once: each row carries the number of its copies, which gives the removed repeats.
    """
    root = output_root.rstrip("/")
    counts = []

    def add(name: str, table: DataFrame) -> DataFrame:
        """Write the clean and the quarantined rows of one table and count them; returns both."""
        marked = table.withColumn("missing_columns", missing_columns(table.drop(COPIES)))
        rows = f"{root}/rows/{name}"
        marked.write.mode("overwrite").parquet(rows)
        stored = spark.read.schema(marked.schema).parquet(rows)
        table = stored.drop(COPIES)
        clean = table.where(F.size("missing_columns") == 0).drop("missing_columns")
        write_partitioned(clean, f"{root}/clean/{name}", CLEAN_LAYOUT[name])
        table.where(F.size("missing_columns") > 0).write.mode("overwrite").parquet(f"{root}/quarantine/{name}")
        kept, quarantined, all_rows = stored.agg(
            F.count_if(F.size("missing_columns") == 0), F.count_if(F.size("missing_columns") > 0),
            F.coalesce(F.sum(COPIES), F.lit(0))).first()
        counts.append((name, kept, quarantined, all_rows - kept - quarantined))
        return table.drop("missing_columns")

    # Hours and matched names are distinct already; only facts can repeat source rows.
    once = F.lit(1).cast("long")
    times = add("times", dim_times(stage_readings(raw.readings), period).withColumn(COPIES, once))
    locations = add("locations", dim_locations(raw.zones, raw.ntas).withColumn(COPIES, once))
    add("trips", fact_trips(stage_trips(_counted(raw.trips)), times, period, also=(COPIES,)))
    readings = stage_readings(_counted(raw.readings))
    add("temperatures", fact_temperatures(readings, times, locations, period, also=(COPIES,)))
    report = spark.createDataFrame(counts, "table_name string, kept bigint, quarantined bigint, repeats_removed bigint")
    report.coalesce(1).write.mode("overwrite").parquet(f"{root}/report")
    hours = counts[0][1]
    if fail_on_missing_hours and hours < period.hours:
        raise QualityGateError(f"{period.hours - hours} hours of {period.label} have no readings; see {root}/report")
    return report
