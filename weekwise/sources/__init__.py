"""Sources and sinks: Parquet tables, CSV and text files, JDBC databases."""

from weekwise.sources.tables import (
    SCHEMAS,
    read_table,
    stream_table,
    table_path,
    work_dir,
)
from weekwise.sources.files import read_csv, read_lines, write_csv, write_table
from weekwise.sources.schema import describe_schema
from weekwise.sources.sql import run_sql
from weekwise.sources import jdbc

__all__ = [
    "SCHEMAS",
    "read_table",
    "stream_table",
    "table_path",
    "work_dir",
    "read_csv",
    "read_lines",
    "write_csv",
    "write_table",
    "describe_schema",
    "run_sql",
    "jdbc",
]
