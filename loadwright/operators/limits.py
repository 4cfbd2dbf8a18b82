"""Previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows as a table.

    With ``order_by`` the rows are the first in that order, found by a per-partition
    top-n and a merge of those (no global sort).  Without it any ``n`` rows come
    back, which is only good for a look at the data.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)
