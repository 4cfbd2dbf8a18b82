"""DataFrame-to-DataFrame operators."""

from loadwright.operators.dedup import (
    dedup_keep_first,
    dedup_report,
    distinct_rows,
    duplicate_key_rows,
    duplicate_row_counts,
    repeated_rows,
)
from loadwright.operators.limits import preview_rows
from loadwright.operators.reconcile import changed_columns, reconcile_by_key

__all__ = [
    "dedup_keep_first",
    "dedup_report",
    "distinct_rows",
    "duplicate_key_rows",
    "duplicate_row_counts",
    "repeated_rows",
    "preview_rows",
    "changed_columns",
    "reconcile_by_key",
]
