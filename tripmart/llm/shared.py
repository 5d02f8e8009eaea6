"""Helpers shared by the text operators: reading tables and cutting lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the session's checkpoint folder.

    The files lie in the folder that ``spark.checkpoint.dir`` names, so they outlive a lost
    executor.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint()


def set_aside(df: DataFrame, *working: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns that are named like ``working`` columns renamed, and how to name them back.

    Spark takes upper and lower case as equal. Without such columns ``df`` stays as it is.
    """
    taken, back = {c.lower() for c in df.columns}, {}
    for name in df.columns:
        if name.lower() in working:
            free = f"kept{name}"
            while free.lower() in taken:
                free = f"{free}_"
            taken.add(free.lower())
            back[free] = name
    return (df.withColumnsRenamed({name: free for free, name in back.items()}) if back else df), back


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def place_among(bounds: list[int], key: Column) -> Column:
    """How many of the sorted ``bounds`` are at most ``key``, looked up in two steps."""
    step = max(1, round(len(bounds) ** 0.5))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    group = F.size(F.filter(F.lit([g[0] for g in groups]), lambda b: b <= key))
    inside = F.size(F.filter(F.array(*map(F.lit, groups))[group - 1], lambda b: b <= key))
    return (group - 1) * step + inside
