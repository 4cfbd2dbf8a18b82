"""A fixed-width digest of a whole row, for counting equal rows cheaply.

The digest is two 64-bit xxHash values of the row's typed values, each
started from a different salt, together with a bitmask of which columns are
NULL (Spark's hash skips NULLs, so without the mask ``(NULL, 'x')`` and
``('x', NULL)`` would hash alike).  Values are hashed one column at a time,
so shifting text between columns changes the hash.  Grouping by the 16-byte
digest instead of by every column keeps wide text columns out of the shuffle;
two different rows share a digest with probability about 2^-128.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Types whose hash equality matches grouping equality (floating point is left
# out: grouping treats -0.0 and 0.0 as equal, their hashes differ).
_HASHABLE = (BinaryType, BooleanType, DateType, DecimalType, IntegralType, StringType, TimestampNTZType, TimestampType)
_MASK_BITS = 62


def digest_supported(df: DataFrame, columns: Sequence[str] | None = None) -> bool:
    names = set(columns or df.columns)
    return all(isinstance(f.dataType, _HASHABLE) for f in df.schema.fields if f.name in names)


def _null_masks(names: Sequence[str]) -> list[Column]:
    masks = []
    for start in range(0, len(names), _MASK_BITS):
        mask = F.lit(0).cast("bigint")
        for bit, name in enumerate(names[start : start + _MASK_BITS]):
            flag = F.when(F.col(f"`{name}`").isNull(), F.lit(1 << bit)).otherwise(F.lit(0)).cast("bigint")
            mask = mask.bitwiseOR(flag)
        masks.append(mask)
    return masks


def row_digest(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """128-bit digest (a struct of two longs) of the given columns (all by default) of each row."""
    names = list(columns or df.columns)
    values = [F.col(f"`{n}`") for n in names]
    masks = _null_masks(names)
    return F.struct(
        F.xxhash64(F.lit("row-digest-1"), *masks, *values).alias("h1"),
        F.xxhash64(F.lit("row-digest-2"), *masks, *values).alias("h2"),
    )
