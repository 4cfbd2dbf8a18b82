"""Joins on document keys that leave the texts where they are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys (8 bytes each) up to this number are sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_KEYS = 4_000_000


def sent_if_few(keys: DataFrame) -> DataFrame:
    """Mark a table of narrow rows to be broadcast, if a count of its rows allows it."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id is not in `rejected`."""
    return docs.join(sent_if_few(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)
