"""Tables that keep every version of a row, each with the time for which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.sinks.parts import ROWS_PER_PART, create_in_parts, key_width, merge_in_parts, part_layout, read_parts

VALID_FROM, VALID_TO, IS_CURRENT = "valid_from", "valid_to", "is_current"


def with_periods(versions: DataFrame, key: str) -> DataFrame:
    """Set each version's end to the start of its key's next one; the last version is the current one."""
    in_order = Window.partitionBy(key).orderBy(VALID_FROM)
    return versions.withColumns({
        VALID_TO: F.lead(VALID_FROM).over(in_order),
        IS_CURRENT: F.lead(F.lit(True)).over(in_order).isNull(),
    })


def combine_versions(history: DataFrame, source: DataFrame, key: str, changed_at: str) -> DataFrame:
    """The history with the versions that `source` adds.

    A source row older than its key's latest version is ignored, and one as old replaces
    it.  Of several source rows with one key and time, the first by all columns counts.
    """
    columns = [c for c in history.columns if c not in (VALID_FROM, VALID_TO, IS_CURRENT)]
    old = history.select(*columns, VALID_FROM, F.lit(False).alias("__new"))
    stacked = old.unionByName(source.select(*columns, F.col(changed_at).alias(VALID_FROM), F.lit(True).alias("__new")))
    latest = F.max(F.when(~F.col("__new"), F.struct(VALID_FROM))).over(Window.partitionBy(key))
    same_time = Window.partitionBy(key, VALID_FROM).orderBy(F.desc("__new"), *(F.col(f"`{c}`").asc_nulls_first() for c in columns))
    kept = (
        stacked.withColumn("__latest", latest)
        .where(~F.col("__new") | F.col("__latest").isNull() | (F.struct(VALID_FROM) >= F.col("__latest")))
        .withColumn("__place", F.row_number().over(same_time))
        .where("__place = 1")
    )
    return with_periods(kept.select(*columns, VALID_FROM), key).select(*history.columns)


def merge_versions(source: DataFrame, table: str, key: str, changed_at: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Merge `source` into a history table and read it back.

    A newer row of a key becomes its current version and closes the one before; nothing is
    ever deleted, and merging the same source again changes nothing.  Besides the source's
    columns the table has `valid_from` (the version's `changed_at`), `valid_to` (null for
    the last version) and `is_current`.  A missing table is created.  It lies in parts of
    neighbouring keys, and only parts with new versions are written.
    """
    spark = source.sparkSession
    if part_layout(spark, table) is None:
        times = F.col(changed_at)
        schema = source.withColumns({VALID_FROM: times, VALID_TO: times, IS_CURRENT: F.lit(True)}).schema
        create_in_parts(spark, schema, table, key, key_width(source, key, rows_per_part))
    merge_in_parts(source, table, lambda history, new: combine_versions(history, new, key, changed_at))
    return read_parts(spark, table)
