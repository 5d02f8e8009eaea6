"""Data-quality checks of the star: hour coverage and missing values in every column.

Each table is profiled in one aggregation pass (one ``count_if`` per column), and the checks are
returned as a report DataFrame so that a run can keep it next to its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.missing import missing_counts
from tripmart.settings import JULY_2018, Period


class QualityGateError(RuntimeError):
    """Raised when a quality check of the star fails."""


def missing_profile_of(table_name: str, table: DataFrame) -> DataFrame:
    """(table_name, column_name, n_missing) for every column of one table."""
    counts = table.agg(*missing_counts(table))
    return counts.unpivot(
        ids=[], values=table.columns, variableColumnName="column_name", valueColumnName="n_missing"
    ).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("n_missing").cast("long").alias("n_missing"),
    )


def missing_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing-value counts for every column of every table."""
    profiles = [missing_profile_of(name, table) for name, table in tables.items()]
    result = profiles[0]
    for profile in profiles[1:]:
        result = result.unionByName(profile)
    return result


def missing_cells(table: DataFrame) -> DataFrame:
    """One row, one column ``missing``: NULL cells plus NaN cells of floating columns."""
    counts = missing_counts(table)
    total = counts[0]
    for count in counts[1:]:
        total = total + count
    return table.agg(total.cast("long").alias("missing"))


def check_no_missing(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: observed missing cells and whether there are none."""
    rows = [
        missing_cells(table).select(
            F.lit(name).alias("table_name"),
            F.col("missing").alias("observed"),
            (F.col("missing") == 0).alias("passed"),
        )
        for name, table in tables.items()
    ]
    result = rows[0]
    for row in rows[1:]:
        result = result.unionByName(row)
    return result


def check_row_count(times: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """The time dimension must have one row per hour of the period."""
    expected = F.lit(period.hours).cast("long")
    return times.agg(F.count(F.lit(1)).alias("observed")).select(
        F.lit("times").alias("table_name"),
        "observed",
        expected.alias("expected"),
        (F.col("observed") == expected).alias("passed"),
    )


def table_stats(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, missing_values): one aggregation pass per table."""
    parts = []
    for name, table in tables.items():
        counts = missing_counts(table)
        missing = counts[0]
        for count in counts[1:]:
            missing = missing + count
        parts.append(
            table.agg(
                F.count(F.lit(1)).alias("row_count"), missing.cast("long").alias("missing_values")
            ).select(F.lit(name).alias("table_name"), "row_count", "missing_values")
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def gate_from_stats(stats: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Quality-gate rows from per-table statistics (see ``table_stats``)."""
    expected_hours = F.lit(period.hours).cast("long")
    hours = stats.where(F.col("table_name") == "times").select(
        F.lit("hour_count").alias("check_name"),
        "table_name",
        F.col("row_count").alias("observed"),
        expected_hours.alias("expected"),
        (F.col("row_count") == expected_hours).alias("passed"),
    )
    missing = stats.select(
        F.lit("no_missing").alias("check_name"),
        "table_name",
        F.col("missing_values").alias("observed"),
        F.lit(0).cast("long").alias("expected"),
        (F.col("missing_values") == 0).alias("passed"),
    )
    return hours.unionByName(missing)


def quality_gate(tables: dict[str, DataFrame], period: Period = JULY_2018) -> DataFrame:
    """Report rows (check_name, table_name, observed, expected, passed) for the whole star.

    ``tables`` maps times, locations, trips and temperatures to their DataFrames; every column
    of every table is checked.
    """
    return gate_from_stats(table_stats(tables), period)


def count_rows(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    """(relation, row_count) for each named relation."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation"), "row_count"
        )
        for name, df in relations.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
