"""Helpers shared by the claim and policyholder jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwright.session import unique_suffix
from loadwright.sources.files import parquet_table

CLAIMS_SOURCE = "claim_records"
CLAIMS_WAREHOUSE = "claims_loaded"
PEOPLE_SOURCE = "policyholders"
PEOPLE_WAREHOUSE = "policyholders_loaded"
EXPORT_LINES = "claim_export_lines"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return parquet_table(spark, folder, name)


def run_database(spark: SparkSession, database: str | None, prefix: str = "warehouse") -> str:
    """The warehouse database a job writes to.

    Without a name, each run gets a database of its own, so a result that is
    still lazy cannot be changed by a later run writing the same table name.
    """
    name = database or f"{prefix}_{unique_suffix()}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name
