"""Readers, writers and message topics."""

from stratum.sources.readers import (
    range_table,
    read_csv,
    read_json_lines,
    read_parquet,
    read_table,
    rows_table,
)
from stratum.sources.sinks import (
    append_partitions,
    replace_partitioned,
    store_version,
)

__all__ = [
    "append_partitions", "range_table", "read_csv",
    "read_json_lines", "read_parquet", "read_table", "replace_partitioned",
    "store_version", "rows_table",
]
