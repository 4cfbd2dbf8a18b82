"""Loads into warehouse and relational tables.

Every load takes its source as a DataFrame, so the same job runs over a JDBC
table, CSV files or Parquet.  Each returns the target as read back by name
after the write, because a DataFrame defined against the target (a delta, say)
would be evaluated again over the refreshed table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadwright.operators.joins import anti_join_new_rows
from loadwright.operators.profiling import high_water_mark_value
from loadwright.operators.projection import filter_above_mark
from loadwright.sinks.catalog import (
    bucketing,
    finish_interrupted_write,
    table_append_by_name,
    table_overwrite,
)
from loadwright.sinks.jdbc import jdbc_overwrite
from loadwright.sinks.key_index import refresh_key_index, rows_with_new_keys
from loadwright.sinks.parts import merge_in_parts, part_layout, read_parts
from loadwright.sources.jdbc import JdbcConn, jdbc_table_scan
from loadwright.session import checkpoint_root


def _has_rows(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table) and bool(spark.table(table).limit(1).count())


def full_load(source: DataFrame, table: str, bucket_by: tuple[str, int] | None = None) -> DataFrame:
    """Replace ``table`` (rows and schema) with a snapshot of ``source`` and read it back.

    ``bucket_by=(key, n)`` buckets the table on its key for later key loads.
    """
    table_overwrite(source, table, bucket_by)
    return source.sparkSession.table(table)


def incremental_load_by_key(source: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Append every source row whose key the table does not hold yet.

    Only the table's key columns are read.  Keys compare NULL-safely, so a second
    run appends nothing.  Rows already in the table are never changed.  Values
    land in the table column of the same name, whatever the source's column
    order.  A missing or empty table receives the whole source.
    """
    spark = source.sparkSession
    finish_interrupted_write(spark, table)
    if not _has_rows(spark, table):
        table_append_by_name(source, table)
        return spark.table(table)
    target = spark.table(table)
    new_rows = anti_join_new_rows(source, target, keys, null_safe=True)
    table_append_by_name(new_rows.select(*target.columns), table)
    return spark.table(table)


def incremental_load_by_indexed_key(source: DataFrame, table: str, key: str) -> DataFrame:
    """:func:`incremental_load_by_key` for one whole-number key, without a scan of the table's keys.

    New keys are found in a stored bitmap index, which then takes in the appended files.
    The first load builds the index.  Choose this for large tables whose keys lie close together.
    """
    spark = source.sparkSession
    finish_interrupted_write(spark, table)
    if not spark.catalog.tableExists(table):
        table_append_by_name(source, table)
    else:
        new_rows = rows_with_new_keys(source, refresh_key_index(spark, table, key), key)
        table_append_by_name(new_rows.select(*spark.table(table).columns), table)
    refresh_key_index(spark, table, key)
    return spark.table(table)


def incremental_load_by_mark(source: DataFrame, table: str, col: str) -> DataFrame:
    """Append the source rows whose ``col`` is above the table's largest ``col``.

    The mark is recomputed from the committed table on every run (a missing or
    empty table has no mark, and then the whole source loads).  The filter is a
    typed predicate, so a JDBC or Parquet source evaluates it and only rows
    above the mark are transferred.  Late rows at or below the mark are never
    loaded; :func:`incremental_load_by_key` catches those.  Rows are only appended once
    all of them are stored, and a rerun first finishes such an append.  So the mark
    never lies above rows that did not arrive.
    """
    spark = source.sparkSession
    finish_interrupted_write(spark, table)
    mark = high_water_mark_value(spark.table(table), col) if spark.catalog.tableExists(table) else None
    delta = filter_above_mark(source, col, mark)
    if spark.catalog.tableExists(table):
        delta = delta.select(*spark.table(table).columns)
    table_append_by_name(delta, table)
    return spark.table(table)


def incremental_load_by_mark_from_jdbc(
    spark: SparkSession,
    conn: JdbcConn,
    source_table: str,
    table: str,
    col: str,
    num_partitions: int = 8,
) -> DataFrame:
    """The high-water-mark load with a relational source, read in parallel ranges.

    The mark comes from the committed warehouse table.  The database reports the
    smallest and largest ``col`` above the mark, and the read is split into
    ranges between those, so the new rows spread over every range instead of
    falling into the last one.  The mark filter is pushed into each range's
    SQL, so only rows above it leave the database.
    """
    from loadwright.sources.jdbc import jdbc_bounds

    finish_interrupted_write(spark, table)
    mark = high_water_mark_value(spark.table(table), col) if spark.catalog.tableExists(table) else None
    bounds = jdbc_bounds(spark, conn, source_table, col, above=mark)
    if bounds[0] is None:
        source = jdbc_table_scan(spark, conn, source_table)
    else:
        source = jdbc_table_scan(spark, conn, source_table, col, num_partitions, bounds=bounds)
    return incremental_load_by_mark(source, table, col)


def merge_keep_first(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    preference: Sequence[Column],
) -> DataFrame:
    """Merge ``source`` into ``table`` by key, keeping one row per key, and read it back.

    Source and table rows are stacked with a boolean column ``__from_source``;
    per key the row that sorts first by ``preference`` (then by every column,
    so ties resolve the same way on every run) is kept.  Rerunning with the same
    source changes nothing as long as ``preference`` is a function of the rows alone.

    A table in parts of one of the keys (see :func:`load_in_parts`) is merged in place:
    only parts that change are written.  Any other table is written anew and swapped in.
    """
    spark = source.sparkSession

    def combine(target: DataFrame, source: DataFrame) -> DataFrame:
        cols = target.columns
        stacked = source.select(*cols, F.lit(True).alias("__from_source")).unionByName(
            target.select(*cols, F.lit(False).alias("__from_source"))
        )
        tiebreak = [F.col(f"`{c}`").asc_nulls_first() for c in cols]
        w = Window.partitionBy(*keys).orderBy(*preference, *tiebreak)
        return stacked.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(*cols)

    layout = part_layout(spark, table)
    if layout and layout[0] in keys:
        merge_in_parts(source, table, combine)
        return read_parts(spark, table)
    finish_interrupted_write(spark, table)
    if not spark.catalog.tableExists(table):
        return full_load(source, table)
    table_overwrite(combine(spark.table(table), source), table, bucketing(spark, table))
    return spark.table(table)


def upsert_latest_source_version(source: DataFrame, table: str, key: str, version_col: str) -> DataFrame:
    """Merge so the table holds, per key, the source row with the largest ``version_col``;
    keys only in the table keep their own latest row (nothing is deleted)."""
    pref = [F.col("__from_source").desc(), F.col(version_col).desc_nulls_last()]
    return merge_keep_first(source, table, [key], pref)


def upsert_newer_wins(source: DataFrame, table: str, key: str, updated_col: str) -> DataFrame:
    """Merge so each key keeps the newer of its source and table rows by ``updated_col``;
    the source row wins a tie.  Keys only in the table are kept."""
    pref = [F.col(updated_col).desc_nulls_last(), F.col("__from_source").desc()]
    return merge_keep_first(source, table, [key], pref)


def split_and_publish(
    source: DataFrame,
    key: str,
    conn: JdbcConn,
    database: str,
    names: Sequence[str] = ("train", "test"),
    weights: Sequence[float] = (0.6, 0.4),
    seed: int = 42,
    key_type: str = "int",
    table_prefix: str = "claims_",
    num_partitions: int = 8,
) -> DataFrame:
    """Cast the key, split by a seeded key hash, and publish every part twice.

    The tagged source is checkpointed once, so all writes see the same rows
    and the source is read a single time.  Each part replaces one relational
    table and one warehouse table.  Returns the published tables read back and
    stacked, with ``split`` and ``store`` (``relational`` or ``warehouse``).
    """
    from loadwright.operators.projection import cast_column
    from loadwright.operators.split import keyed_split

    spark = source.sparkSession
    checkpoint_root(spark)
    tagged = keyed_split(cast_column(source, key, key_type), key, names, weights, seed).checkpoint(eager=True)
    out = []
    for name in names:
        part = tagged.where(F.col("split") == name).drop("split")
        rel_table = f"{table_prefix}{name}"
        wh_table = f"{database}.{table_prefix}{name}"
        jdbc_overwrite(part, conn, rel_table, num_partitions)
        table_overwrite(part, wh_table)
        out.append(
            jdbc_table_scan(spark, conn, rel_table, key, num_partitions)
            .select(*part.columns)
            .withColumn(key, F.col(key).cast(key_type))
            .withColumn("split", F.lit(name))
            .withColumn("store", F.lit("relational"))
        )
        out.append(
            spark.table(wh_table).withColumn("split", F.lit(name)).withColumn("store", F.lit("warehouse"))
        )
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def clean_csv_and_publish(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    conn: JdbcConn,
    table: str,
    schema=None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files, keep the first row per key in file order, replace a relational
    table with the result (no index column) and read it back.

    File order is recovered from the scan itself (file, split start, row
    position), so "first" holds when a file is read in several splits.
    """
    from loadwright.operators.dedup import dedup_keep_first
    from loadwright.sources.files import csv_scan

    rows = csv_scan(spark, path, schema=schema, with_order=True, multiline=multiline)
    first = dedup_keep_first(rows, keys, ["_file", "_block", "_row"]).drop("_file", "_block", "_row")
    return publish_relational(first, conn, table, keys[0])


def publish_relational(df: DataFrame, conn: JdbcConn, table: str, key: str | None = None, num_partitions: int = 8) -> DataFrame:
    """Replace a relational table with ``df`` and read it back (column names kept).

    Rows are written over ``num_partitions`` connections and read in as many ranges
    of ``key``, if that is a whole-number column; NULL keys belong to the first range.
    """
    jdbc_overwrite(df, conn, table, num_partitions)
    ranged = key is not None and isinstance(df.schema[key].dataType, IntegralType)
    return jdbc_table_scan(df.sparkSession, conn, table, key if ranged else None, num_partitions).select(*df.columns)


def write_quarantine(rejected: DataFrame, table: str) -> DataFrame:
    """Replace a quarantine table with the rejected rows and read it back."""
    table_overwrite(rejected, table)
    return rejected.sparkSession.table(table)
