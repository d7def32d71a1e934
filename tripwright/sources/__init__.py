"""Readers and writers: Parquet, CSV text, time-range scans and table sinks."""

from tripwright.sources.files import (
    read_csv,
    read_parquet,
    read_time_range,
    register_view,
    save_table,
    write_partitioned,
)
from tripwright.sources.trip_csv import TRIP_FIELDS, parse_trip_lines

__all__ = [
    "TRIP_FIELDS",
    "parse_trip_lines",
    "read_csv",
    "read_parquet",
    "read_time_range",
    "register_view",
    "save_table",
    "write_partitioned",
]
