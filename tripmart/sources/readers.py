"""Readers of the four raw inputs with declared schemas, binding columns by position.

Each source exists as files of some format (Parquet tables, CSV exports, a positional JSON
document). Whatever the format, columns are bound by position to the declared schema, never by
header name and never inferred; a value that does not fit its declared type becomes NULL
(permissive) rather than failing the read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart import schemas

RAW_TABLES = ("taxi_trips", "sensor_readings", "taxi_zones", "nta_rows")


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and type the first ``len(schema)`` columns of ``df`` as declared.

    Values that do not convert become NULL. Missing trailing columns are filled with NULL.
    """
    columns = []
    for index, field in enumerate(schema.fields):
        if index < len(df.columns):
            source = F.col(f"`{df.columns[index]}`")
            if df.schema.fields[index].dataType == field.dataType:
                columns.append(source.alias(field.name))
            else:
                columns.append(source.try_cast(field.dataType).alias(field.name))
        else:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(columns)


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return bind_by_position(spark.read.parquet(path), schema)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """CSV with a declared schema; the header line is skipped, never used for names."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def nta_fields(cells: str = "cells") -> list:
    """Borough, code and name picked from positional cells; a missing position gives NULL."""
    return [
        F.get(F.col(cells), schemas.NTA_CELL_BOROUGH).alias("boro_name"),
        F.get(F.col(cells), schemas.NTA_CELL_CODE).alias("nta_code"),
        F.get(F.col(cells), schemas.NTA_CELL_NAME).alias("nta_name"),
    ]


def scan_nta_rows(nta_rows: DataFrame) -> DataFrame:
    """Neighbourhood rows (``sid``, ``cells``) to (boro_name, nta_code, nta_name)."""
    return nta_rows.select(nta_fields("cells"))


def read_nta_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Neighbourhoods from a JSON document whose ``data`` member lists positional rows.

    With ``multi_line=False`` each line is one such document, so a large export split into
    lines is read in parallel; a single multi-line document is read by one task.
    """
    doc = spark.read.schema(schemas.NTA_DOCUMENT).option("multiLine", multi_line).json(path)
    return doc.select(F.explode("data").alias("cells")).select(nta_fields("cells"))


@dataclass(frozen=True)
class RawInputs:
    """The four raw inputs, typed as declared; neighbourhoods already picked from their cells."""

    trips: DataFrame
    readings: DataFrame
    zones: DataFrame
    ntas: DataFrame


def read_nta_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_table(spark, path, schemas.NTA_ROWS)


def read_raw_tables(spark: SparkSession, folder: str) -> RawInputs:
    """Read ``taxi_trips``, ``sensor_readings``, ``taxi_zones`` and ``nta_rows`` Parquet tables."""
    folder = folder.rstrip("/")
    return RawInputs(
        trips=read_parquet_table(spark, f"{folder}/taxi_trips.parquet", schemas.TRIPS),
        readings=read_parquet_table(spark, f"{folder}/sensor_readings.parquet", schemas.READINGS),
        zones=read_parquet_table(spark, f"{folder}/taxi_zones.parquet", schemas.ZONES),
        ntas=scan_nta_rows(read_nta_rows(spark, f"{folder}/nta_rows.parquet")),
    )


def read_raw_files(
    spark: SparkSession, trips_csv: str, readings_csv: str, zones_csv: str, nta_json: str
) -> RawInputs:
    """Read the four inputs as exported files: three CSV files and one JSON document."""
    return RawInputs(
        trips=read_csv_table(spark, trips_csv, schemas.TRIPS),
        readings=read_csv_table(spark, readings_csv, schemas.READINGS),
        zones=read_csv_table(spark, zones_csv, schemas.ZONES),
        ntas=read_nta_json(spark, nta_json),
    )
