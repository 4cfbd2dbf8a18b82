"""Warehouse tables in parts of neighbouring keys, of which a merge rewrites only those that change.

A part holds the keys of one range.  Its rows lie in a folder that the catalog points to.
New rows of a part are first written to a new folder, and then the pointer moves, so
at any time each part is complete: as before the merge or as after it.  A merge that
stopped between two parts is finished by running it again.  Folders that no pointer
names any more stay inside the table's own folder and go when the table is dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from loadwright.functions.digest import row_digest
from loadwright.session import unique_suffix
from loadwright.sinks.catalog import ensure_database
from loadwright.storage import matching

#: The column that numbers a row's part.
PART = "key_part"
#: Part of rows without a key.
NO_KEY = -(1 << 62)
ROWS_PER_PART = 1_000_000
KEY, WIDTH = "loadwright.part.key", "loadwright.part.width"


def part_layout(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """The key of a table in parts and how many key values a part spans; None for other tables."""
    if not spark.catalog.tableExists(table):
        return None
    found = {row["key"]: row["value"] for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    return (found[KEY], int(found[WIDTH])) if KEY in found else None


def part_of(key: str, width: int) -> Column:
    return F.coalesce(F.floor(F.col(key) / width).cast("long"), F.lit(NO_KEY))


def read_parts(spark: SparkSession, table: str) -> DataFrame:
    """A table's rows without the number of their part."""
    return spark.table(table).drop(PART)


def create_in_parts(spark: SparkSession, schema: StructType, table: str, key: str, width: int) -> None:
    """Create an empty table whose parts span `width` values of a whole-number key each."""
    if not isinstance(schema[key].dataType, IntegralType):
        raise TypeError(f"parts need a whole-number key; {key} is {schema[key].dataType.simpleString()}")
    ensure_database(spark, table)
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}, {PART} BIGINT) USING parquet PARTITIONED BY ({PART}) TBLPROPERTIES ('{KEY}' = '{key}', '{WIDTH}' = '{width}')")


def key_width(rows: DataFrame, key: str, rows_per_part: int = ROWS_PER_PART) -> int:
    """How many key values hold about `rows_per_part` rows, if they are spread evenly."""
    low, high, count = rows.agg(F.min(key), F.max(key), F.count("*")).first()
    return max(1, (high - low + 1) * rows_per_part // count) if low is not None else rows_per_part


def put_parts(rows: DataFrame, table: str) -> list[int]:
    """Replace the parts that `rows` (with their part's number) belong to; returns their numbers."""
    spark = rows.sparkSession
    location = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{location}/_parts_{unique_suffix()}"
    rows.hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
    written = {int(path.rsplit("=", 1)[1]): path for path in matching(spark, f"{folder}/{PART}=*")}
    known = {int(row["partition"].rsplit("=", 1)[1]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for part in sorted(known.intersection(written)):
        spark.sql(f"ALTER TABLE {table} PARTITION ({PART} = {part}) SET LOCATION '{written[part]}'")
    new = [f"PARTITION ({PART} = {part}) LOCATION '{written[part]}'" for part in sorted(set(written).difference(known))]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(new)}")
    spark.catalog.refreshTable(table)
    return sorted(written)


def load_in_parts(source: DataFrame, table: str, key: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Create a table in parts with the rows of `source` and read it back; the table must not exist."""
    width = key_width(source, key, rows_per_part)
    create_in_parts(source.sparkSession, source.schema, table, key, width)
    put_parts(source.withColumn(PART, part_of(key, width)), table)
    return read_parts(source.sparkSession, table)


def _content(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Per part the number of rows and the sum of their digests, which no order of rows changes."""
    digest = row_digest(rows, list(columns))
    sums = [F.sum(digest[name].cast("decimal(38,0)")).alias(name) for name in ("h1", "h2")]
    return rows.groupBy(PART).agg(F.count("*").alias("n"), *sums)


def merge_in_parts(source: DataFrame, table: str, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
    """Replace the parts of `table` that `source` changes; returns their numbers.

    `combine` takes table rows and source rows that cover the same ranges of keys, and
    returns what the table shall hold there, which must include every key.  Parts without source rows aren't read, and
    parts that stay equal aren't written.
    """
    spark = source.sparkSession
    key, width = part_layout(spark, table)
    touched = [row[0] for row in source.select(part_of(key, width)).distinct().collect()]
    old = spark.table(table).where(F.col(PART).isin(touched))
    merged = combine(old.drop(PART), source).withColumn(PART, part_of(key, width)).persist()
    try:
        columns = [c for c in merged.columns if c != PART]
        before, after = ({tuple(row) for row in _content(rows, columns).collect()} for rows in (old, merged))
        changed = sorted({row[0] for row in after - before})
        return put_parts(merged.where(F.col(PART).isin(changed)), table) if changed else []
    finally:
        merged.unpersist()
