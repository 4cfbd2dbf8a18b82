"""File scans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Unquoted CSV values read as missing, in addition to the empty field.
DEFAULT_NULL_TOKENS = ("", "NA", "null", "N/A")


def parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    with_order: bool = False,
    null_tokens: Sequence[str] = DEFAULT_NULL_TOKENS,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header line.

    Doubled quotes inside quoted fields are unescaped.  Several missing-value
    tokens are honoured: the text is read as strings, the tokens are nulled,
    and only then are the columns cast (``try_cast``, so bad text is NULL and no
    row fails).  Without a schema the types are inferred from the cleaned text.

    ``with_order`` adds ``_file``, ``_block`` and ``_row`` columns that together
    recover file order, so "first row per key" can mean first in the file even
    when one file is read in several splits.  ``multiline`` allows line breaks
    inside quoted fields but stops a file from being split.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    raw = reader.csv(path)
    cols = []
    for c in raw.columns:
        col = F.col(f"`{c}`")
        cols.append(F.when(col.isin(list(null_tokens)), F.lit(None).cast("string")).otherwise(col).alias(c))
    if with_order:
        cols += [
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
        ]
    text = raw.select(*cols)
    if schema is None:
        return _infer_and_cast(text, exclude=("_file", "_block", "_row"))
    target = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    casts = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in target.fields]
    extra = [c for c in ("_file", "_block", "_row") if with_order]
    return text.select(*casts, *extra)


def _infer_and_cast(text: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Pick bigint, double or string per column from the cleaned text, in one pass."""
    names = [c for c in text.columns if c not in exclude]
    checks = []
    for c in names:
        col = F.col(f"`{c}`")
        checks.append(F.bool_and(col.isNull() | col.try_cast("bigint").isNotNull()).alias(f"i{len(checks)}"))
        checks.append(F.bool_and(col.isNull() | col.try_cast("double").isNotNull()).alias(f"d{len(checks) - 1}"))
    row = text.agg(*checks).first() if names else None
    out = []
    for i, c in enumerate(names):
        is_int, is_double = row[2 * i], row[2 * i + 1]
        t = "bigint" if is_int else ("double" if is_double else "string")
        out.append(F.col(f"`{c}`").try_cast(t).alias(c) if t != "string" else F.col(f"`{c}`"))
    return text.select(*out, *[c for c in text.columns if c in exclude])
