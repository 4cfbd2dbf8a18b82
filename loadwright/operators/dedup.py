"""Duplicate keys and repeated whole rows.

Grouping treats NULL as equal to NULL, as a key comparison in pandas does, so
all of these use grouping or window partitions rather than equi-joins (where
NULL matches nothing).  Counting is done with aggregations that combine on the
map side first, so a key or a row repeated millions of times collapses to one
partial count per partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.digest import digest_supported, row_digest


def _cols(df: DataFrame) -> list[Column]:
    return [F.col(f"`{c}`") for c in df.columns]


def duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key occurs on more than one row, the first occurrence included.

    Key counts come from a partial aggregation; the rows are then matched to
    the repeated keys with a NULL-safe semi join.  Adaptive execution broadcasts
    the repeated-key set when it turns out small and splits a skewed key's
    partition when it does not.
    """
    counts = df.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
    dup = counts.toDF(*[f"__d_{k}" for k in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(dup[f"__d_{k}"])
        cond = c if cond is None else cond & c
    return df.join(dup, cond, "left_semi")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """One row per key: the first in ``order_by`` order (NULL keys form one group).

    Written as ``row_number() == 1`` so Spark inserts a group limit before the
    shuffle: each map task forwards at most one row per key, which keeps a hot
    key from landing whole on one reducer.  Add enough ``order_by`` columns to
    make the choice unique, or the kept row is arbitrary among ties.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def whole_row_counts(df: DataFrame) -> DataFrame:
    """Each distinct whole row with ``__n``, how often it occurs."""
    return df.groupBy(*_cols(df)).agg(F.count(F.lit(1)).alias("__n"))


def _row_groups(df: DataFrame, key: str | None, by_digest: bool) -> DataFrame:
    """Distinct whole rows as groups with their count ``__n`` (and ``key`` when given).

    With ``by_digest`` (and column types it supports) a row is represented by
    its 128-bit digest, so only the key and 16 bytes per row are shuffled.
    """
    if by_digest and digest_supported(df):
        lead = [F.col(key).alias(key)] if key else []
        return df.select(*lead, row_digest(df).alias("__digest")).groupBy(*([key] if key else []), "__digest").agg(
            F.count(F.lit(1)).alias("__n")
        )
    return whole_row_counts(df)


def duplicate_row_counts(df: DataFrame, by_digest: bool = True) -> DataFrame:
    """Rows ``is_duplicate=false`` with ``n`` distinct rows and ``is_duplicate=true`` with
    ``n`` surplus copies; a class with no rows is omitted.  The two add up to the
    row count.
    """
    totals = _row_groups(df, None, by_digest).agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.coalesce(F.sum("__n"), F.lit(0)).alias("rows")
    )
    pairs = F.array(
        F.struct(F.lit(False).alias("is_duplicate"), F.col("distinct_rows").cast("bigint").alias("n")),
        F.struct(F.lit(True).alias("is_duplicate"), (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("n")),
    )
    return totals.select(F.inline(pairs)).where(F.col("n") > 0)


def repeated_rows(df: DataFrame, chunk: int = 10000) -> DataFrame:
    """For each distinct row occurring n times, n - 1 copies of it.

    Together with :func:`distinct_rows` this gives back the input as a multiset.
    The copies of one row are produced in chunks of at most ``chunk`` rows that
    are spread over the tasks first, so a row repeated millions of times is not
    expanded by a single task.
    """
    counted = whole_row_counts(df).where(F.col("__n") > 1)
    surplus = F.col("__n") - 1
    chunks = counted.select(
        *_cols(df), surplus.alias("__surplus"), F.explode(F.sequence(F.lit(0), F.floor((surplus - 1) / chunk))).alias("__c")
    )
    sized = chunks.select(
        *_cols(df), "__c", F.least(F.lit(chunk).cast("bigint"), F.col("__surplus") - F.col("__c") * chunk).alias("__m")
    )
    # Hash on the chunk number too, so the chunks of one row go to different tasks.
    spread = sized.repartition(F.col("__c"), *_cols(df))
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__m"))).alias("__copy")
    return spread.select(*_cols(df), copies).drop("__copy")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct whole row once (NULL equal to NULL, text compared exactly)."""
    return df.distinct()


def dedup_report(df: DataFrame, key: str, by_digest: bool = True) -> DataFrame:
    """One row: ``n_rows``, ``n_distinct_rows``, ``n_ids`` (NULL counting as one),
    ``n_repeated_ids`` and ``n_rows_repeated_id``.

    Computed as a cascade of two aggregations over one scan: whole rows first
    (giving the distinct-row count), then keys over the distinct rows, whose
    summed counts give rows per key.
    """
    rows = _row_groups(df, key, by_digest)
    per_key = rows.groupBy(key).agg(F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__variants"))
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum("__variants"), F.lit(0)).cast("bigint").alias("n_distinct_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids"),
        F.count(F.when(F.col("__rows") > 1, True)).cast("bigint").alias("n_repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("__rows") > 1, F.col("__rows"))), F.lit(0)).cast("bigint").alias(
            "n_rows_repeated_id"
        ),
    )
