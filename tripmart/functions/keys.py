"""Hour keys of the star: ``yyyyMMddHH`` as a long, computed from calendar parts.

The key is arithmetic, so it is the same in every table and on every run, needs no shuffle or
window to assign, and can be computed on either side of a join without looking it up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_key_of_parts(year: Column, month: Column, day: Column, hour: Column) -> Column:
    return (
        year.cast("long") * 1_000_000
        + month.cast("long") * 10_000
        + day.cast("long") * 100
        + hour.cast("long")
    )


def hour_key(ts: Column | str, hour: Column | str | None = None) -> Column:
    """Key of the hour of ``ts``; ``hour`` overrides the timestamp's own hour when given."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if hour is None:
        hour_col = F.hour(ts)
    else:
        hour_col = F.col(hour) if isinstance(hour, str) else hour
    return hour_key_of_parts(F.year(ts), F.month(ts), F.dayofmonth(ts), hour_col)


def key_year(key: Column) -> Column:
    return (key / 1_000_000).cast("int")


def key_month(key: Column) -> Column:
    return ((key / 10_000).cast("long") % 100).cast("int")


def key_day(key: Column) -> Column:
    return ((key / 100).cast("long") % 100).cast("int")


def key_hour(key: Column) -> Column:
    return (key % 100).cast("int")


def month_of(ts: Column | str) -> Column:
    """Calendar month of a time as the number yyyyMM."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts) * 100 + F.month(ts)


def months_between_keys(first: str, second: str) -> Column:
    """Calendar months from the hour key ``first`` to ``second``: 0 within one month."""
    first_month, second_month = (
        key_year(F.col(key)) * 12 + key_month(F.col(key)) for key in (first, second)
    )
    return second_month - first_month


def key_date(key: Column) -> Column:
    """Calendar date of an hour key; NULL, never an error, for a key that is no real hour.

    Spark may evaluate this below a filter or join that removes such keys, so it must not raise.
    """
    midnight = F.try_make_timestamp_ntz(
        key_year(key), key_month(key), key_day(key), F.lit(0), F.lit(0), F.lit(0)
    )
    return midnight.cast("date")
