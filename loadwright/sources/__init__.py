"""Scans: Parquet folders, CSV text, JDBC tables and queries, catalog tables."""

from loadwright.sources.catalog import table_exists, table_scan, table_sql
from loadwright.sources.files import csv_scan, parquet_table

__all__ = [
    "table_exists",
    "table_scan",
    "table_sql",
    "csv_scan",
    "parquet_table",
]
