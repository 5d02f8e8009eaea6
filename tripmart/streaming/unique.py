"""Drop repeated trip records from a stream, remembering only recent trips.

Trips have no id, so copies are rows that agree in every column. Spark's own duplicate removal drops
rows behind the watermark, which would lose late trips. Here each batch is compared with the trips
remembered so far: those not more than 24 hours before most pickups of the latest batch, so that a
single wrong time far ahead does not empty the memory. Older trips pass uncompared.

A batch writes to a folder named by its number and leaves its memory in one of two places by turns.
A batch that is repeated after a stop therefore reads the same memory and replaces its own output.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.operators.staging import stage_trips
from tripmart.plans.sinks import is_committed
from tripmart.schemas import TRIPS
from tripmart.settings import JULY_2018, Period

REMEMBERED = timedelta(hours=24)
# Share of a batch's pickups that lie before the time from which memory is counted back.
FRONTIER = 0.9


def start_unique_trips_stream(
    trips_stream: DataFrame,
    output: str,
    checkpoint: str,
    period: Period = JULY_2018,
    remembered: timedelta = REMEMBERED,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each trip with a pickup in ``period`` to ``output``, without copies of remembered trips.

    A trip is never lost, however late it comes. It appears once if all its copies come before any
    pickup more than ``remembered`` later than its own. ``read_unique_trips`` reads the result.
    """
    staged = stage_trips(trips_stream).select(*TRIPS.fieldNames())

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before, after = (f"{output}/memory-{(batch_id + step) % 2}" for step in (1, 0))
        arrived = batch.where(period.contains(F.col("PU_date"))).distinct()
        known = spark.read.parquet(before) if batch_id and is_committed(spark, before) else None
        # Set difference takes NULL and NaN as equal to themselves.
        new = arrived if known is None else arrived.exceptAll(known.select(*arrived.columns))
        written = f"{output}/trips/batch={batch_id}"
        new.write.mode("overwrite").parquet(written)
        new = spark.read.schema(arrived.schema).parquet(written)
        trips = new if known is None else known.unionByName(new)
        latest = arrived.agg(F.percentile_approx("PU_date", FRONTIER)).first()[0]
        if latest is not None:
            oldest = F.lit((latest - remembered).isoformat(" ")).cast("timestamp_ntz")
            trips = trips.where(F.col("PU_date") >= oldest)
        trips.write.mode("overwrite").parquet(after)

    writer = staged.writeStream.foreachBatch(add_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_unique_trips(spark: SparkSession, output: str) -> DataFrame:
    """All trips that the stream has written so far."""
    columns = ", ".join(
        f"{f.name} {'timestamp_ntz' if f.name in ('PU_date', 'DO_date') else f.dataType.simpleString()}" for f in TRIPS)
    return spark.read.schema(columns).parquet(f"{output}/trips").select(*TRIPS.fieldNames())
