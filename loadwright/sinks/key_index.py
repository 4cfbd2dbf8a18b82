"""An exact index of the whole-number keys in a warehouse table, one bit per possible key.

The index lies in a table beside its target.  It holds bitmaps of 32,768 neighbouring keys
each and the names of the data files they cover.  Data files never change, so bringing the
index up to date reads the keys of new files only, whoever wrote them.  If a covered file
is gone, the table was replaced, and the index is built anew.

An index of keys that lie close together takes an eighth of a byte per key.  Keys spread
thinly over a huge range need up to 4 KB each (before compression); use the plain key join for those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loadwright.sinks.catalog import finish_interrupted_write, table_append_by_name, table_location, table_overwrite
from loadwright.storage import matching

SUFFIX = "__key_index"


def _bitmaps(keys: DataFrame, key: str) -> DataFrame:
    """One bitmap per range of keys; rows without a key make one with a null range."""
    value = F.col(key).cast("long")
    return keys.groupBy(F.bitmap_bucket_number(value).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))


def _has_bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def refresh_key_index(spark: SparkSession, table: str, key: str) -> DataFrame:
    """Bring the index of `table` up to date and return its bitmaps (`bucket`, `bits`).

    Only data files that the index does not cover yet are read, and of them only the key.
    A stopped run leaves the index as it was or complete.
    """
    if not isinstance(spark.table(table).schema[key].dataType, IntegralType):
        raise TypeError(f"an index needs a whole-number key; {key} is {spark.table(table).schema[key].dataType.simpleString()}")
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} has partition columns; only tables without them can be indexed")
    index = f"{table}{SUFFIX}_{key}"
    finish_interrupted_write(spark, index)
    files = {path.rsplit("/", 1)[1] for path in matching(spark, f"{table_location(spark, table)}/part-*")}
    known = spark.catalog.tableExists(index)
    covered = {row[0] for row in spark.table(index).where("file IS NOT NULL").select("file").collect()} if known else set()
    extend = known and covered <= files
    fresh = files - covered if extend else files
    if fresh or not extend:
        keys = spark.table(table)
        if extend:
            keys = keys.where(F.col("_metadata.file_name").isin(sorted(fresh)))
        names = spark.createDataFrame([(name,) for name in sorted(fresh)], "file string")
        rows = names.unionByName(_bitmaps(keys.select(key), key), allowMissingColumns=True)
        if extend:
            table_append_by_name(rows, index)
        else:
            table_overwrite(rows, index)
    return spark.table(index).where("bits IS NOT NULL").select("bucket", "bits")


def rows_with_new_keys(source: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """The rows of `source` whose key is in no bitmap of `index`; null counts as a key of its own.

    Equal to an anti join with the indexed table, but what moves is at most one bitmap per
    32,768 keys and load instead of every key.
    """
    value = F.col(f"__source.`{key}`").cast("long")
    same_range = F.bitmap_bucket_number(value).eqNullSafe(F.col("__index.bucket"))
    held = value.isNull() | _has_bit(F.col("__index.bits"), F.bitmap_bit_position(value))
    return source.alias("__source").join(index.alias("__index"), same_range & held, "left_anti")
