"""Partitioned Parquet output of star tables and their typed read-back.

Writes always replace the target folder (Spark's overwrite mode), never append, so writing twice
leaves the same content as writing once and a rerun discards whatever a stopped attempt left.

Before a partitioned write the rows are rebalanced on the partition columns: Spark groups each
partition value into few tasks, so each task writes few folders, while adaptive execution splits
a partition value that holds a large share of the rows over several tasks instead of one.
During that write adaptive execution is kept from merging small shuffle partitions: the cost of
a partitioned write grows with the number of folders, not bytes, so merging by size would leave
many thousands of folders to a single task. For the same reason only very large shuffle partitions
are split: each part writes its own file into every folder of the partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.schemas import STAR_LAYOUT


WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Size from which a shuffle partition is split.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
}


@contextmanager
def _settings_for_folders(spark: SparkSession) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    sort_within: Sequence[str] = (),
) -> None:
    """Replace ``path`` with ``df`` as Parquet partitioned by ``partition_by``.

    ``sort_within`` orders rows inside each file after the partition columns.
    """
    if not partition_by:
        df.write.mode("overwrite").parquet(path)
        return
    out = df.hint("rebalance", *partition_by)
    if sort_within:
        out = out.sortWithinPartitions(*partition_by, *sort_within)
    with _settings_for_folders(df.sparkSession):
        out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path)


def read_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a (partitioned) Parquet folder with declared types, in declared column order.

    Partition columns take their declared types instead of inferred ones, and a NULL partition
    value reads back as NULL.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_star_table(df: DataFrame, root: str, name: str, sort_within: Sequence[str] = ()) -> str:
    """Write one star table under ``root/name`` in its standard layout; returns the path."""
    _, partition_by = STAR_LAYOUT[name]
    path = f"{root.rstrip('/')}/{name}"
    write_partitioned(df, path, partition_by, sort_within)
    return path


def read_star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema, _ = STAR_LAYOUT[name]
    return read_typed(spark, f"{root.rstrip('/')}/{name}", schema)


def read_star_partition(spark: SparkSession, root: str, name: str, value: int | str) -> DataFrame:
    """Rows of one value of the table's first partition column; only its folder is listed.

    A value that was never written has no rows.
    """
    schema, partition_by = STAR_LAYOUT[name]
    table = f"{root.rstrip('/')}/{name}"
    path = f"{table}/{partition_by[0]}={value}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(path).select(*schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its Hadoop file system, not a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def input_version(spark: SparkSession, *paths: str) -> str:
    """Names, sizes and times of all files below ``paths``, as text that changes when any of them does."""
    jvm, seen = spark.sparkContext._jvm, []
    for path in paths:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop_path, True)
        while files.hasNext():
            status = files.next()
            seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return "|".join(sorted(seen))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once Spark has committed a write job to ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
