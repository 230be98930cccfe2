"""Readers and writers for the feeds: CSV, JSON, Parquet, text manifests.

All readers declare their schema; none infers one.
"""

from airepi.sources.readers import (
    landed_flights,
    read_csv_by_name,
    read_csv_feed,
    read_csv_recursive,
    read_csv_skip_bad,
    read_delimited_by_position,
    read_flight_csv,
    read_json_document,
    read_json_lines,
    read_parquet_by_position,
    read_table,
    read_templated,
)
from airepi.sources.sinks import with_row_index, write_csv_with_index, write_parquet

__all__ = [
    "landed_flights",
    "read_csv_by_name",
    "read_csv_feed",
    "read_csv_recursive",
    "read_csv_skip_bad",
    "read_delimited_by_position",
    "read_flight_csv",
    "read_json_document",
    "read_json_lines",
    "read_parquet_by_position",
    "read_table",
    "read_templated",
    "with_row_index",
    "write_csv_with_index",
    "write_parquet",
]
