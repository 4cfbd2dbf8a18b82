"""Column profiles that grow with each load of a table, without a second look at earlier rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.sinks.catalog import finish_interrupted_write, table_append_by_name

#: Binary logarithm of a sketch's size; distinct counts then have a standard error of 0.8 %.
SKETCH_BITS = 14


def profile_by_load(rows: DataFrame, load: Column) -> DataFrame:
    """Per load and column of `rows`: the numbers of rows and of values, and a sketch of the distinct values.

    Every row becomes one pair per column, so that each task keeps small sketches and no more.
    """
    hashed = F.when(F.col("pair.value").isNotNull(), F.xxhash64("pair.value"))  # sketches would skip an empty text
    pairs = F.array(*(F.struct(F.lit(name).alias("name"), F.col(f"`{name}`").cast("string").alias("value")) for name in rows.columns))
    return (
        rows.select(load.alias("load"), F.explode(pairs).alias("pair"))
        .groupBy("load", F.col("pair.name").alias("column_name"))
        .agg(F.count("*").alias("n_rows"), F.count("pair.value").alias("non_null"), F.hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch"))
    )


def add_to_profile(rows: DataFrame, table: str, load: Column) -> DataFrame:
    """Add the loads in `rows` to a stored profile and read it back with estimated distinct counts.

    `load` says to which load a row belongs; loads follow each other in its order.  The profile has a row per load and
    column, which describes all rows up to that load.  It is continued from its own last
    load, so only new rows are read.  Loads up to that one are ignored, so a rerun adds nothing;
    so are rows without a load.  A column that appears later counts from then on.
    """
    spark = rows.sparkSession
    finish_interrupted_write(spark, table)
    if spark.catalog.tableExists(table):
        stored = spark.table(table)
        latest = stored.agg(F.max("load")).first()[0]
    else:
        latest = None
    fresh = profile_by_load(rows.where(load.isNotNull() if latest is None else load > F.lit(latest)), load)
    if latest is not None:
        fresh = fresh.unionByName(stored.where(F.col("load") == F.lit(latest)))
    so_far = Window.partitionBy("column_name").orderBy("load")
    sums = [F.sum(name).over(so_far).alias(name) for name in ("n_rows", "non_null")]
    grown = fresh.select("load", "column_name", *sums, F.hll_union_agg("sketch").over(so_far).alias("sketch"))
    table_append_by_name(grown if latest is None else grown.where(F.col("load") > F.lit(latest)), table)
    return spark.table(table).withColumn("approx_distinct", F.hll_sketch_estimate("sketch")).drop("sketch")
