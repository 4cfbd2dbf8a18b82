"""Numbering events within a group in time order, with hot groups split.

Position and previous event within a group are window functions over the
group.  A window partitioned by the group alone would send a group holding a
large share of the rows (a fleet policyholder, say) to one task, so each group
is also cut at fixed time bounds: rows are numbered and lagged within each
(group, piece), and each piece is then patched with the count of earlier rows
and the last row before it, taken from a small per-piece table (at most
``pieces`` rows per group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.operators.arrivals import key_range, range_count


def sequence_within_group(
    df: DataFrame, group: str, time_col: str, tiebreak: str, pieces: int | None = None
) -> DataFrame:
    """Adds ``seq`` (1-based position in ``time_col``, then ``tiebreak``, order within
    ``group``), ``prev_<tiebreak>`` and ``prev_<time_col>`` (the previous row's
    values, NULL for the first).  Rows with a NULL group are left out.  By
    default the number of time pieces follows the number of rows.
    """
    micros = F.unix_micros(F.col(time_col).cast("timestamp"))
    rows = df.where(F.col(group).isNotNull()).withColumn("__t", micros)
    pieces = pieces or range_count(rows)
    qs = [i / pieces for i in range(1, pieces)]
    bounds = rows.agg(F.percentile_approx("__t", qs, 10000)).first()[0] if qs else None
    rows = rows.withColumn("__piece", key_range("__t", sorted(set(b for b in bounds or [] if b is not None))))

    order = [F.col(time_col), F.col(tiebreak)]
    w = Window.partitionBy(group, "__piece").orderBy(*order)
    local = (
        rows.withColumn("__pos", F.row_number().over(w))
        .withColumn("__prev_key", F.lag(tiebreak).over(w))
        .withColumn("__prev_time", F.lag(time_col).over(w))
    )

    last = F.max_by(F.struct(F.col(tiebreak).alias("k"), F.col(time_col).alias("t")), F.struct(*order))
    per_piece = rows.groupBy(group, "__piece").agg(F.count(F.lit(1)).alias("__n"), last.alias("__last"))
    before = Window.partitionBy(group).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.select(
        group,
        "__piece",
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"),
        F.last("__last", ignorenulls=True).over(before).alias("__carry"),
    )
    joined = local.join(offsets, [group, "__piece"])
    return joined.select(
        *df.columns,
        (F.col("__offset") + F.col("__pos")).cast("bigint").alias("seq"),
        F.when(F.col("__pos") == 1, F.col("__carry.k")).otherwise(F.col("__prev_key")).alias(f"prev_{tiebreak}"),
        F.when(F.col("__pos") == 1, F.col("__carry.t")).otherwise(F.col("__prev_time")).alias(f"prev_{time_col}"),
    )


def totals_before(points: DataFrame, group: str, at: str, measures: Sequence[str], pieces: int | None = None) -> DataFrame:
    """Adds ``before_<measure>``: its sum over the group's rows with a smaller ``at`` (bigint).

    A row that only asks for totals holds zeros.  Rows with a NULL group form one
    group.  Groups are cut in pieces of ``at`` as in :func:`sequence_within_group`.
    """
    pieces = pieces or range_count(points)
    qs = [i / pieces for i in range(1, pieces)]
    bounds = points.agg(F.percentile_approx(at, qs, 10000)).first()[0] if qs else None
    rows = points.withColumn("__piece", key_range(at, sorted(set(bounds or []))))
    earlier = Window.partitionBy(group, "__piece").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    pieces_before = Window.partitionBy(group).orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "__piece").agg(*(F.sum(m).alias(m) for m in measures))
    offsets = sums.select(
        F.col(group).alias("__group"), F.col("__piece").alias("__of"), *(F.sum(m).over(pieces_before).alias(f"__{m}") for m in measures)
    )
    inside = rows.select("*", *(F.sum(m).over(earlier).alias(f"__in_{m}") for m in measures))
    joined = inside.join(offsets, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__piece") == F.col("__of")))
    totals = [(F.coalesce(f"__in_{m}", F.lit(0)) + F.coalesce(f"__{m}", F.lit(0))).alias(f"before_{m}") for m in measures]
    return joined.select(*points.columns, *totals)
