"""Warehouse tables in the session catalog.

Overwrites write a new table, and appends write their rows to a table beside the target.
Only when that is complete does it take effect, and a run that stops meanwhile is
finished by the next one (:func:`finish_interrupted_write`).
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.session import unique_suffix
from loadwright.storage import exists, matching, move

#: Follows the table's name in that of its complete replacement; the time comes next.
COMPLETE = "__replacement_"
#: The same for a table whose complete rows are to be added.
APPENDED = "__append_"


def split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    if len(parts) == 1:
        return None, parts[0]
    return ".".join(parts[:-1]), parts[-1]


def ensure_database(spark: SparkSession, table: str) -> None:
    """Create the database of a qualified table name if it is missing."""
    db, _ = split_name(table)
    if db is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")


def table_overwrite(df: DataFrame, table: str, bucket_by: tuple[str, int] | None = None) -> None:
    """Replace a managed table's rows and schema, creating its database if missing.

    ``bucket_by=(column, n)`` stores the table in ``n`` buckets of that column,
    so later joins and merges on the column read it already partitioned and
    shuffle only the other side.

    The rows are written as a new table, which takes the old one's place only
    when it is complete.  So ``df`` may read the table it replaces, and a failed
    write leaves the old table as it was.  If a run stops between the two
    catalog steps of the swap, :func:`finish_interrupted_replace` completes it.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    db, name = split_name(table)
    prefix = f"{db}." if db else ""
    suffix = unique_suffix()
    partial = f"{prefix}{name}__partial_{suffix}"
    complete = f"{prefix}{name}{COMPLETE}{time.time_ns():020d}_{suffix}"
    writer = df.write.mode("errorifexists")
    if bucket_by is not None:
        col, n = bucket_by
        writer = writer.bucketBy(n, col).sortBy(col)
    try:
        writer.saveAsTable(partial)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {partial}")
        raise
    spark.sql(f"ALTER TABLE {partial} RENAME TO {complete}")
    if spark.catalog.tableExists(table):
        _finish_appends(spark, table)  # what a stopped run was adding goes with the old table
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {complete} RENAME TO {table}")


def bucketing(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """The column and number of a table's buckets, if it is bucketed by one column."""
    found = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()}
    columns = [c.strip(" `") for c in found.get("Bucket Columns", "").strip("[]").split(",") if c.strip()]
    return (columns[0], int(found["Num Buckets"])) if len(columns) == 1 else None


def table_append_by_position(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by position whatever their names.

    The table must exist and the column counts must agree.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist; an append by position needs an existing table")
    width = len(spark.table(table).columns)
    if width != len(df.columns):
        raise ValueError(f"{table} has {width} columns, the input has {len(df.columns)}")
    _append(df, table)


def table_append_by_name(df: DataFrame, table: str) -> None:
    """Append rows, matching columns by name whatever their order.

    A missing table is created from the input.  An input column the table lacks
    makes the append fail; input columns are cast to the table's types.  The
    columns are put in the table's order first and then inserted, so the
    table's own layout (its bucketing, say) is kept.
    """
    spark = df.sparkSession
    ensure_database(spark, table)
    if not spark.catalog.tableExists(table):
        df.write.mode("append").saveAsTable(table)
        return
    target = spark.table(table)
    lowered = {c.lower() for c in target.columns}
    extra = [c for c in df.columns if c.lower() not in lowered]
    if extra:
        raise ValueError(f"columns {extra} are not in {table}")
    _append(df.select(*[F.col(f"`{c}`") for c in target.columns]), table)


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a table's data files."""
    return spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def _append(df: DataFrame, table: str) -> None:
    """Add rows, in the table's column order, so that a stopped run leaves none or is finished later.

    The rows are first written to a table of the same layout.  When it is complete and named
    as such, its files are moved into the target's folder one by one.  Tables with
    partition columns get their rows by a plain insert.
    """
    spark = df.sparkSession
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        df.write.insertInto(table)
        return
    suffix = unique_suffix()
    partial, complete = f"{table}__partial_{suffix}", f"{table}{APPENDED}{time.time_ns():020d}_{suffix}"
    spark.sql(f"CREATE TABLE {partial} LIKE {table}")
    try:
        df.write.insertInto(partial)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {partial}")
        raise
    spark.sql(f"ALTER TABLE {partial} RENAME TO {complete}")
    _move_rows(spark, complete, table)
    spark.sql(f"DROP TABLE {complete}")


def _move_rows(spark: SparkSession, source: str, table: str) -> int:
    """Move the data files of one table to another; returns how many were left to move."""
    target = table_location(spark, table)
    files = matching(spark, f"{table_location(spark, source)}/part-*")
    for path in files:
        place = f"{target}/{path.rsplit('/', 1)[1]}"
        if not exists(spark, place):  # else another run has just moved it
            move(spark, path, place)
    if files:
        spark.catalog.refreshTable(table)
    return len(files)


def finish_interrupted_write(spark: SparkSession, table: str) -> None:
    """Complete what a stopped run left half done: a replacement of the table, or an append to it.

    Every load calls this before it looks at its target.  Appended rows whose table was
    complete are all added, each once; incomplete ones are not, and their load runs again.
    """
    finish_interrupted_replace(spark, table)
    if spark.catalog.tableExists(table):
        _finish_appends(spark, table)


def _finish_appends(spark: SparkSession, table: str) -> None:
    for name in _tables_beside(spark, table, APPENDED):
        _move_rows(spark, name, table)


def _tables_beside(spark: SparkSession, table: str, kind: str) -> list[str]:
    """Names of the tables that complete writes to `table` go through, the oldest first."""
    db, name = split_name(table)
    if db and not spark.catalog.databaseExists(db):
        return []
    within = f" IN {db}" if db else ""
    found = spark.sql(f"SHOW TABLES{within} LIKE '{name}{kind}*'").collect()
    return sorted(f"{db + '.' if db else ''}{row['tableName']}" for row in found)


def finish_interrupted_replace(spark: SparkSession, table: str) -> bool:
    """Complete a replacement that stopped after the old table was dropped.

    Only complete replacements count, and of several the latest.  Returns True when
    a table was renamed into place.
    """
    if spark.catalog.tableExists(table):
        return False
    waiting = _tables_beside(spark, table, COMPLETE)
    if waiting:
        spark.sql(f"ALTER TABLE {waiting[-1]} RENAME TO {table}")
    return bool(waiting)
