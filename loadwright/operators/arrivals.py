"""Rows that arrive after rows with larger keys.

A high-water-mark load on a key skips a row that arrives after some row with
a larger key has been loaded.  Finding those rows needs, for every key, the
earliest arrival among all larger keys: a suffix minimum over key order.  A
window ordered over the whole table would run in one task, so the scan is
split: keys are cut into ranges at approximate quantiles, each range computes
its own suffix minimum, and the per-range minima (one row per range) are
combined in a small window and broadcast back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task scans in order.
ROWS_PER_RANGE = 1_000_000


def key_range(key: str, bounds: list) -> F.Column:
    """Index of the key range a key falls in: the number of bounds below it.

    A pure function of the key, so every use of it in a plan agrees; the
    ranges are contiguous and their index grows with the key.  The bounds are
    searched in blocks, so a row meets about twice the root of their number.
    """
    if not bounds:
        return F.lit(0)
    size = math.isqrt(len(bounds) - 1) + 1
    blocks = [bounds[i : i + size] for i in range(0, len(bounds), size)]

    def below(values: F.Column) -> F.Column:
        return F.size(F.filter(values, lambda bound: bound < F.col(key)))

    block = F.greatest(below(F.array(*[F.lit(x[0]) for x in blocks])), F.lit(1))
    inside = F.element_at(F.array(*[F.array(*[F.lit(b) for b in x]) for x in blocks]), block)
    return (block - 1) * size + below(inside)


def range_count(df: DataFrame) -> int:
    """How many ranges the rows of ``df`` are split into: one per ``ROWS_PER_RANGE``."""
    return 1 + df.count() // ROWS_PER_RANGE


def earliest_arrival_after_key(df: DataFrame, key: str, time_col: str, ranges: int | None = None) -> DataFrame:
    """Per non-NULL key: ``__bound``, the earliest ``time_col`` among rows with a larger key.

    Range bounds are approximate quantiles of the keys (at most ``ranges - 1``
    scalars); by default the number of ranges follows the number of keys.  Any bounds give the same answer; quantiles only balance the
    ranges.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(time_col).alias("__first"))
    ranges = ranges or range_count(per_key)
    qs = [i / ranges for i in range(1, ranges)]
    bounds = per_key.agg(F.percentile_approx(key, qs, 10000)).first()[0] if qs else None
    ranged = per_key.withColumn("__range", key_range(key, sorted(set(b for b in bounds or [] if b is not None))))
    # Keys descend, so that the frame only grows: Spark then keeps one running minimum.
    larger = Window.partitionBy("__range").orderBy(F.desc(key)).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("__within", F.min("__first").over(larger))
    # One row per range, so this small window and its broadcast are bounded by ``ranges``.
    per_range = ranged.groupBy("__range").agg(F.min("__first").alias("__range_first"))
    after = per_range.select(
        "__range",
        F.min("__range_first").over(Window.orderBy(F.desc("__range")).rowsBetween(Window.unboundedPreceding, -1)).alias("__after"),
    )
    return within.join(F.broadcast(after), "__range").select(key, F.least("__within", "__after").alias("__bound"))


def late_arrivals(df: DataFrame, key: str, time_col: str, ranges: int | None = None) -> DataFrame:
    """Rows whose ``time_col`` is later than that of some row with a larger ``key``.

    Adds ``earliest_later_key_at`` (the earliest arrival among larger keys) and
    ``late_by_micros`` (how much later this row arrived).  Rows with a NULL key
    or time are not compared.
    """
    bounds = earliest_arrival_after_key(df, key, time_col, ranges)
    joined = df.join(bounds, key)
    late = joined.where(F.col(time_col) > F.col("__bound"))
    return late.select(
        *df.columns,
        F.col("__bound").alias("earliest_later_key_at"),
        F.timestamp_diff("MICROSECOND", F.col("__bound"), F.col(time_col)).alias("late_by_micros"),
    )
