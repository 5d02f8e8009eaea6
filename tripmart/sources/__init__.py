"""Readers of the raw inputs."""

from tripmart.sources.readers import (
    RAW_TABLES,
    RawInputs,
    bind_by_position,
    read_csv_table,
    read_nta_json,
    read_nta_rows,
    read_parquet_table,
    read_raw_files,
    read_raw_tables,
    scan_nta_rows,
)

__all__ = [
    "RAW_TABLES",
    "RawInputs",
    "bind_by_position",
    "read_csv_table",
    "read_nta_json",
    "read_nta_rows",
    "read_parquet_table",
    "read_raw_files",
    "read_raw_tables",
    "scan_nta_rows",
]
