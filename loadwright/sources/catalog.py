"""Catalog (warehouse) tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a warehouse table by (database-qualified) name; names match case-insensitively."""
    return spark.table(table)


def table_sql(spark: SparkSession, sql: str, args: Mapping[str, Any] | None = None) -> DataFrame:
    """Run SQL over warehouse tables with named parameters (``:name``) bound, never spliced."""
    return spark.sql(sql, args=dict(args) if args else None)
