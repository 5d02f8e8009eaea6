"""Staging: parse raw text times, add calendar parts, split combined place names.

All functions are ``DataFrame -> DataFrame`` projections or generators; none shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.parsing import parse_date, parse_date_time
from tripmart.settings import JULY_2018, Period


def stage_trips(trips: DataFrame) -> DataFrame:
    """Raw trips -> both times as wall-clock timestamps plus month, PU/DO day and hour.

    ``month`` comes from the pickup only. One row per raw row; unparseable times are NULL.
    """
    parsed = trips.withColumns(
        {"PU_date": parse_date_time("PU_date"), "DO_date": parse_date_time("DO_date")}
    )
    return parsed.withColumns(
        {
            "month": F.month("PU_date"),
            "PU_day": F.dayofmonth("PU_date"),
            "DO_day": F.dayofmonth("DO_date"),
            "PU_hour": F.hour("PU_date"),
            "DO_hour": F.hour("DO_date"),
        }
    )


def stage_readings(readings: DataFrame) -> DataFrame:
    """Raw readings -> ``date`` as midnight of that day, plus ``month`` and ``day``.

    The source ``year`` and ``hour`` columns pass through unchanged and are not reconciled.
    """
    parsed = readings.withColumn("date", parse_date("date"))
    return parsed.withColumns({"month": F.month("date"), "day": F.dayofmonth("date")})


def filter_period(staged_readings: DataFrame, period: Period = JULY_2018) -> DataFrame:
    """Staged readings whose parsed date lies in the period; NULL dates drop out."""
    return staged_readings.where(period.contains(F.col("date")))


def valid_hour(hour: str = "hour"):
    """An hour-of-day column that is 0 to 23; NULL and out-of-range hours fail."""
    return F.col(hour).between(0, 23)


def split_names(df: DataFrame, delimiter: str, column: str = "nta_name") -> DataFrame:
    """One row per ``delimiter``-separated piece of ``column``, other columns repeated.

    Pieces keep their text exactly, empty pieces included; a NULL name yields no row.
    """
    pattern = "\\Q" + delimiter + "\\E"
    return df.withColumn(column, F.explode(F.split(F.col(column), pattern)))


def split_zone_names(zones: DataFrame, delimiter: str = "/") -> DataFrame:
    """One zone row per ``/``-separated zone name."""
    return split_names(zones, delimiter)


def split_nta_names(ntas: DataFrame, delimiter: str = "-") -> DataFrame:
    """One neighbourhood row per ``-``-separated name, the code repeated on each."""
    return split_names(ntas, delimiter)
