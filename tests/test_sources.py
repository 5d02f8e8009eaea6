"""CSV and JSON exports read into the same tables as the Parquet copies."""

from __future__ import annotations

import csv
import json
import os

import pyarrow.parquet as pq

from tests.conftest import table_folder
from tripmart import schemas
from tripmart.sources.readers import (
    read_csv_table,
    read_nta_json,
    read_raw_tables,
)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_zone_csv_binds_by_position(spark, scratch):
    folder = table_folder("sf0.001")
    table = pq.read_table(os.path.join(folder, "taxi_zones.parquet")).to_pylist()
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", newline="") as handle:
        writer = csv.writer(handle)
        writer.writerow(["LocationID", "Borough", "Zone", "service_zone"])  # names differ
        for row in table:
            writer.writerow(["" if v is None else v for v in row.values()])
    from_csv = read_csv_table(spark, path, schemas.ZONES)
    expected = read_raw_tables(spark, folder).zones
    # CSV has no NULL text: an empty field reads back as NULL, as the Parquet NULL does.
    assert _rows(from_csv) == _rows(expected)
    assert from_csv.schema == schemas.ZONES


def test_trip_csv_is_permissive(spark, scratch):
    path = os.path.join(scratch, "trips.csv")
    with open(path, "w") as handle:
        handle.write(",".join(schemas.TRIPS.fieldNames()) + "\n")
        handle.write(",,,,,,,,,,,,,,,,\n")  # the empty first row of an export
        handle.write("2,7/4/2018 13:05,7/4/2018 13:40,x,1.5,1,N,56,170,1,7,0.5,0.5,1,0,0.3,9.3\n")
    rows = read_csv_table(spark, path, schemas.TRIPS).collect()
    assert len(rows) == 2
    assert all(v is None for v in rows[0])
    assert rows[1].passenger_count is None and rows[1].PU_location_id == 56


def test_positional_json_document(spark, scratch):
    folder = table_folder("sf0.001")
    cells = [r["cells"] for r in pq.read_table(os.path.join(folder, "nta_rows.parquet")).to_pylist()]
    cells.append(["short", "row"])  # a row without positions 11 to 13
    path = os.path.join(scratch, "nta.json")
    with open(path, "w") as handle:
        json.dump({"meta": {"view": "made up for the test"}, "data": cells}, handle, indent=1)
    from_json = read_nta_json(spark, path)
    expected = read_raw_tables(spark, folder).ntas.collect()
    assert _rows(from_json) == sorted([tuple(r) for r in expected] + [(None, None, None)], key=str)
