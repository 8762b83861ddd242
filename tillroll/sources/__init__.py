"""Reading and writing the raw tables and the prepared outputs."""

from tillroll.sources.tables import (
    RawTables,
    load_tables,
    path_exists,
    read_csv,
    read_jsonl,
    read_parquet,
    read_table,
)
from tillroll.sources.sinks import stage_table, write_csv, write_jsonl, write_parquet

__all__ = [
    "RawTables",
    "load_tables",
    "path_exists",
    "read_csv",
    "read_jsonl",
    "read_parquet",
    "read_table",
    "stage_table",
    "write_csv",
    "write_jsonl",
    "write_parquet",
]
