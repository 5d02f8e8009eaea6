"""Run parameters shared by every job: the reporting period and the shared work folder."""

from __future__ import annotations

import calendar
import hashlib
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Above this many hours a period's time dimension is no longer broadcast to every task;
# joins against it fall back to a shuffle join. A month has 744 hours.
BROADCAST_HOURS_LIMIT = 200_000


@dataclass(frozen=True)
class Period:
    """Half-open wall-clock interval [start, end) without a time zone."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty period: {self.start} to {self.end}")
        for bound in (self.start, self.end):
            if bound.tzinfo is not None:
                raise ValueError("period bounds are wall-clock times without a zone")

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        days = calendar.monthrange(year, month)[1]
        start = datetime(year, month, 1)
        return cls(start, start + timedelta(days=days))

    @classmethod
    def parse(cls, text: str) -> Period:
        """Parse ``yyyy-MM`` as one calendar month."""
        year, month = text.split("-")
        return cls.month(int(year), int(month))

    def next_month(self) -> Period:
        """The calendar month after the one this period starts in."""
        year, month = self.start.year, self.start.month
        return Period.month(year + month // 12, month % 12 + 1)

    @property
    def hours(self) -> int:
        return int((self.end - self.start).total_seconds() // 3600)

    @property
    def label(self) -> str:
        return self.start.strftime("%Y-%m")

    @property
    def is_single_month(self) -> bool:
        first = Period.month(self.start.year, self.start.month)
        return first == self

    @property
    def broadcastable(self) -> bool:
        """True when the period's hour set is small enough to ship to every task."""
        return self.hours <= BROADCAST_HOURS_LIMIT

    def start_lit(self) -> Column:
        return F.lit(self.start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def end_lit(self) -> Column:
        return F.lit(self.end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")

    def contains(self, ts: Column) -> Column:
        """Predicate: the wall-clock timestamp lies in [start, end)."""
        return (ts >= self.start_lit()) & (ts < self.end_lit())


JULY_2018 = Period.month(2018, 7)


def shared_folder(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError(
            "spark.checkpoint.dir is not set: name a folder that all executors share when the"
            " session is built"
        )
    return configured.rstrip("/")


def work_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """Stable output folder for one job over given inputs, below the shared folder."""
    digest = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/tripmart/{job}/{digest}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, below the shared folder."""
    return f"{shared_folder(spark)}/tripmart/{job}/run-{uuid.uuid4().hex}"
