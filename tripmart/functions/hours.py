"""Clock hours of a period as numbers from 0, so that hours can be counted, shifted and filled in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.keys import key_date, key_hour
from tripmart.settings import Period


def hour_number(ts: Column | str, period: Period, hour: Column | str | None = None) -> Column:
    """Whole clock hours from midnight of the period's first day to ``ts``; ``hour`` replaces its own hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.hour(ts) if hour is None else (F.col(hour) if isinstance(hour, str) else hour)
    return F.datediff(ts, period.start_lit()) * 24 + hour


def hour_number_of_key(time_id: Column, period: Period) -> Column:
    return hour_number(key_date(time_id), period, key_hour(time_id))


def hour_start(number: Column, period: Period) -> Column:
    """The wall-clock time at which hour ``number`` begins."""
    midnight = F.date_trunc("day", period.start_lit()).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=number)


def like_hour(number: Column, period: Period) -> Column:
    """0 to 167 for the hours of a week: equal for the same weekday and hour of day."""
    return F.pmod(number, F.lit(168))
