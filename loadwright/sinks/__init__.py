"""Sinks: warehouse tables (overwrite, append by position or name, swap) and JDBC tables."""

from loadwright.sinks.catalog import (
    ensure_database,
    table_append_by_name,
    table_append_by_position,
    table_overwrite,
)

__all__ = [
    "ensure_database",
    "table_append_by_name",
    "table_append_by_position",
    "table_overwrite",
]
