"""Strict, zone-free parsing of US-style date and time text.

The sources write times as ``M/d/yyyy H:mm`` with optional seconds and dates as ``M/d/yyyy``,
with or without zero padding. Anything else (ISO text, a 12-hour clock, stray spaces, junk,
impossible dates) must become NULL rather than raise or be guessed at, and the result must not
depend on the session time zone or parser policy.

One regular expression checks the form and puts the fields in ISO order; the cast then yields
wall-clock time, and NULL for impossible dates and clock readings. Spark repeats the whole
expression in every filter that it moves down to the scan, so it names its text only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
CLOCK = r"([0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)"
ISO_DATE = "$3-$1-$2"


def _parse(text: Column | str, form: str, iso: str) -> Column:
    """``timestamp_ntz`` of text that has exactly this form; other text leaves all fields empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(text, rf"(?s)\A(?:{form}|.*)\z", iso).try_cast("timestamp_ntz")


def parse_date_time(text: Column | str) -> Column:
    """``timestamp_ntz`` of ``M/d/yyyy H:mm[:ss]`` text, NULL when the text is anything else."""
    return _parse(text, f"{DATE} {CLOCK}", f"{ISO_DATE} $4")


def parse_date(text: Column | str) -> Column:
    """``timestamp_ntz`` of midnight for ``M/d/yyyy`` text, NULL when the text is anything else."""
    return _parse(text, DATE, ISO_DATE)
