"""The star schema as one set of lazy plans, plus its SQL surface and preview."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.dimensions import dim_locations, dim_times
from tripmart.operators.facts import (
    fact_temperatures,
    fact_temperatures_compat,
    fact_trips,
    fact_trips_compat,
)
from tripmart.operators.staging import stage_readings, stage_trips
from tripmart.schemas import STAR_TABLES
from tripmart.settings import JULY_2018, Period
from tripmart.sources.readers import RawInputs


@dataclass(frozen=True)
class Star:
    """The four star tables."""

    times: DataFrame
    locations: DataFrame
    trips: DataFrame
    temperatures: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "times": self.times,
            "locations": self.locations,
            "trips": self.trips,
            "temperatures": self.temperatures,
        }


@dataclass(frozen=True)
class PlannedStar:
    """The four star tables over raw inputs, each planned when it is first asked for.

    Planning the temperature fact counts the lookups; whoever needs only trips starts no such job.
    """

    raw: RawInputs
    period: Period = JULY_2018
    compat: bool = False
    match_borough: bool = False

    @cached_property
    def times(self) -> DataFrame:
        return dim_times(stage_readings(self.raw.readings), self.period)

    @cached_property
    def locations(self) -> DataFrame:
        return dim_locations(self.raw.zones, self.raw.ntas, match_borough=self.match_borough)

    @cached_property
    def trips(self) -> DataFrame:
        fact = fact_trips_compat if self.compat else fact_trips
        return fact(stage_trips(self.raw.trips), self.times, self.period)

    @cached_property
    def temperatures(self) -> DataFrame:
        fact = fact_temperatures_compat if self.compat else fact_temperatures
        return fact(stage_readings(self.raw.readings), self.times, self.locations, self.period)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def build_star(
    raw: RawInputs,
    period: Period = JULY_2018,
    compat: bool = False,
    match_borough: bool = False,
) -> PlannedStar:
    """Both dimensions and both facts of ``period`` as lazy plans over the raw inputs."""
    return PlannedStar(raw, period, compat, match_borough)


def publish_views(spark: SparkSession, star: Star | PlannedStar) -> None:
    """Make the star queryable in SQL as ``times``, ``locations``, ``trips``, ``temperatures``."""
    for name, table in star.tables().items():
        table.createOrReplaceTempView(name)


def preview_rows(table: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` smallest rows ordered by all columns: a preview that is the same on every run.

    Ascending order puts NULL first and NaN after every number. Spark plans this as a per-task
    top-n followed by a merge of those n-row lists, never a full sort.
    """
    return table.orderBy(*table.columns).limit(n)
