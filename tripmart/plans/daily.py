"""A star that grows by the day: add new days, or load a day again, without touching the others.

Layout under the output root::

    root/loads/                                     log: which load holds each day
    root/<table>/slot=0|1/load_day=yyyyMMdd/        rows of one day
    root/locations/slot=0|1/load_day=.../           the whole bridge, as of each load

A load writes its days into the slot that the log does not point to, then adds its line to the log.
Until then readers see the days as they were, so a stopped load leaves no trace and can be run again.
A day takes up at most two slots however often it is loaded.

A trip belongs to the day on which its later end falls. It is stored as soon as that day is loaded and
is part of the star once both of its hours are. So the order in which days arrive makes no difference,
and trips that run past midnight are kept.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.keys import hour_key
from tripmart.operators.dimensions import dim_locations, dim_times
from tripmart.operators.facts import TRIP_FACT_COLUMNS, fact_temperatures, trip_hour_keys
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.staging import stage_readings, stage_trips
from tripmart.plans.sinks import path_exists
from tripmart.plans.star import Star
from tripmart.schemas import STAR_LAYOUT
from tripmart.settings import Period
from tripmart.sources.readers import RawInputs

LOG = "loads"
LOG_COLUMNS = "load_id string, load_day int, slot int, number bigint"
DAILY_TABLES = ("times", "trips", "temperatures")


def _day_number(day: date) -> int:
    return day.year * 10_000 + day.month * 100 + day.day


def _day_of_key(key: Column | str) -> Column:
    return F.floor((F.col(key) if isinstance(key, str) else key) / 100).cast("int")


def _loaded_days(spark: SparkSession, root: str) -> dict[int, tuple[int, str, int]]:
    """Slot, load and number of the last load of each day; one small row per day and load."""
    if not path_exists(spark, f"{root}/{LOG}"):
        return {}
    log = spark.read.schema(LOG_COLUMNS).json(f"{root}/{LOG}")
    last = log.groupBy("load_day").agg(F.max_by(F.struct("slot", "load_id", "number"), "number").alias("last"))
    return {row.load_day: tuple(row.last) for row in last.collect()}


def _rows_of_loads(spark: SparkSession, root: str, table: str, loads: dict[int, tuple[int, str, int]]) -> DataFrame:
    """Rows of ``table`` that the given loads wrote, with their ``load_day``; other folders are not read."""
    schema, _ = STAR_LAYOUT[table]
    by_load: dict[tuple[int, str], list[int]] = {}
    for day, (slot, load_id, _) in loads.items():
        by_load.setdefault((slot, load_id), []).append(day)
    wanted = reduce(lambda a, b: a | b, (
        (F.col("slot") == slot) & F.col("load_day").isin(days) & (F.col("load_id") == load_id)
        for (slot, load_id), days in by_load.items()), F.lit(False))
    stored = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", load_id string, slot int, load_day int"
    return spark.read.schema(stored).parquet(f"{root}/{table}").where(wanted).select(*schema.fieldNames(), "load_day")


def load_days(spark: SparkSession, raw: RawInputs, output_root: str, days: Iterable[date]) -> DataFrame:
    """Add ``days`` to the star under ``output_root``, or replace them; one report row per day and table.

    The inputs may hold other days as well; they are read once, whatever the number of days.
    """
    root, days = output_root.rstrip("/"), sorted(set(days))
    if not days:
        raise ValueError("no days to load")
    before, load_id = _loaded_days(spark, root), uuid.uuid4().hex
    number = 1 + max((n for _, _, n in before.values()), default=0)
    slots = {_day_number(day): 1 - before[_day_number(day)][0] if _day_number(day) in before else 0 for day in days}
    second = [day for day, slot in slots.items() if slot]
    listed = F.broadcast(spark.createDataFrame([(day,) for day in slots], "listed_day int"))

    def write(table: DataFrame, name: str, day: Column) -> None:
        """Keep the rows of the listed days. Compared null-safely, as keys come from parsed text."""
        rows = table.withColumn("load_day", day)
        rows = rows.join(listed, F.col("load_day").eqNullSafe(F.col("listed_day")), "left_semi")
        rows.withColumns({"load_id": F.lit(load_id), "slot": F.col("load_day").isin(second).cast("int")}).hint(
            "rebalance", "slot", "load_day"
        ).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot", "load_day").parquet(f"{root}/{name}")

    first, last = (datetime(day.year, day.month, day.day) for day in (days[0], days[-1]))
    period = Period(first, last + timedelta(days=1))
    readings = stage_readings(raw.readings)
    times, locations = dim_times(readings, period), dim_locations(raw.zones, raw.ntas)
    write(times, "times", _day_of_key("time_id"))
    write(locations, "locations", F.lit(_day_number(days[-1])))
    write(fact_temperatures(readings, times, locations, period), "temperatures", _day_of_key("time_id"))
    later_end = F.greatest("PU_date", "DO_date")
    both_known = F.col("PU_date").isNotNull() & F.col("DO_date").isNotNull()
    trips = trip_hour_keys(stage_trips(raw.trips)).withColumn("day_key", F.when(both_known, hour_key(later_end)))
    write(trips.select(*TRIP_FACT_COLUMNS, "day_key"), "trips", _day_of_key("day_key"))

    log = [(load_id, day, slot, number) for day, slot in slots.items()]
    spark.createDataFrame(log, LOG_COLUMNS).coalesce(1).write.mode("append").json(f"{root}/{LOG}")
    return _report(spark, root, [_day_number(day) for day in days])


def _tables_by_day(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star's tables with the day that each row belongs to."""
    loads = _loaded_days(spark, root)
    tables = {name: _rows_of_loads(spark, root, name, loads) for name in DAILY_TABLES}
    known = broadcast_if_small(tables["times"].select("time_id"))
    for key in ("PU_date_id", "DO_date_id"):
        tables["trips"] = tables["trips"].join(known.withColumnRenamed("time_id", key), key, "left_semi")
    return tables


def _report(spark: SparkSession, root: str, days: list[int]) -> DataFrame:
    listed = spark.createDataFrame([(day, name) for day in days for name in DAILY_TABLES], "load_day int, table_name string")
    counts = [
        table.groupBy("load_day").agg(F.count(F.lit(1)).alias("n")).withColumn("table_name", F.lit(name))
        for name, table in _tables_by_day(spark, root).items()
    ]
    counted = reduce(DataFrame.unionByName, counts)
    return listed.join(counted, ["load_day", "table_name"], "left").select(
        F.to_date(F.col("load_day").cast("string"), "yyyyMMdd").alias("day"), "table_name",
        F.coalesce("n", F.lit(0)).cast("long").alias("rows_added"))


def read_daily_star(spark: SparkSession, output_root: str) -> Star:
    """The star of all days loaded so far, with the location bridge of the last load."""
    root = output_root.rstrip("/")
    loads = _loaded_days(spark, root)
    if not loads:
        raise FileNotFoundError(f"no day has been loaded under {root}")
    newest = max(n for _, _, n in loads.values())
    last = max(day for day, (_, _, n) in loads.items() if n == newest)
    tables = _tables_by_day(spark, root) | {"locations": _rows_of_loads(spark, root, "locations", {last: loads[last]})}
    return Star(**{name: table.select(*STAR_LAYOUT[name][0].fieldNames()) for name, table in tables.items()})
