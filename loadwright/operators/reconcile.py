"""Compare a source table with its warehouse copy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.functions.digest import digest_supported, row_digest


def reconcile_by_key(source: DataFrame, target: DataFrame, key: str, by_digest: bool = True) -> DataFrame:
    """One row per key found in either table: ``n_source``, ``n_target`` and ``status``.

    ``status`` is ``source_only``, ``target_only``, ``same`` (the two multisets of
    whole rows for the key are equal, NULL equal to NULL) or ``changed``.

    Both tables are stacked and counted per distinct whole row, then per key;
    both steps are aggregations with map-side combining, so no key's rows are
    collected into a list and no join is needed.  With ``by_digest`` (when the
    column types allow it) rows are grouped by key and a 128-bit row digest, so
    the first shuffle carries the key and 16 bytes per row instead of the whole row; set it
    to False to group by the columns themselves.
    """
    cols = source.columns
    target = target.select(*cols)
    if by_digest and digest_supported(source):
        s = source.select(key, row_digest(source, cols).alias("__digest"), F.lit(1).alias("__s"), F.lit(0).alias("__t"))
        t = target.select(key, row_digest(target, cols).alias("__digest"), F.lit(0).alias("__s"), F.lit(1).alias("__t"))
        keys = [key, "__digest"]
    else:
        s = source.select(*cols, F.lit(1).alias("__s"), F.lit(0).alias("__t"))
        t = target.select(*cols, F.lit(0).alias("__s"), F.lit(1).alias("__t"))
        keys = cols
    per_row = s.unionByName(t).groupBy(*keys).agg(F.sum("__s").alias("__cs"), F.sum("__t").alias("__ct"))
    per_key = per_row.groupBy(key).agg(
        F.sum("__cs").cast("bigint").alias("n_source"),
        F.sum("__ct").cast("bigint").alias("n_target"),
        F.max((F.col("__cs") != F.col("__ct")).cast("int")).alias("__differs"),
    )
    status = (
        F.when(F.col("n_target") == 0, "source_only")
        .when(F.col("n_source") == 0, "target_only")
        .when(F.col("__differs") == 0, "same")
        .otherwise("changed")
    )
    return per_key.select(key, "n_source", "n_target", status.alias("status"))


def changed_columns(
    source: DataFrame, target: DataFrame, key: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keys present in both tables whose rows differ, with the differing column names.

    Columns are compared NULL-safely and exactly, and listed in the source's
    column order.  Keys must be unique in each table.
    """
    cols = [c for c in (columns or source.columns) if c != key]
    s = source.select(key, *[F.col(c).alias(f"__s_{c}") for c in cols])
    t = target.select(key, *[F.col(c).alias(f"__t_{c}") for c in cols])
    joined = s.join(t, key, "inner")
    names = F.array(
        *[F.when(~F.col(f"__s_{c}").eqNullSafe(F.col(f"__t_{c}")), F.lit(c)) for c in cols]
    )
    changed = F.filter(names, lambda x: x.isNotNull())
    return joined.select(key, changed.alias("changed_columns")).where(F.size("changed_columns") > 0)
