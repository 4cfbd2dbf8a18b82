"""Bounded samples of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.llm.lookups import drop_tokenizers

#: Most labelled rows that a classifier is fitted on, shared equally by the classes.
MAX_TRAINING_ROWS = 6000
#: A class is sampled in this many parts by a hash of the key, so that no task orders all its rows.
PARTS = 16


def labelled_features(docs: DataFrame, labels: DataFrame, features: Callable[[str], np.ndarray], max_rows: int = MAX_TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels (as text) of at most `max_rows` documents with text.

    `labels` has doc_id and label; rows with a null in either are left out, and only one
    row per document counts.  Each class gets an equal share of the rows, chosen by a
    hash of the key, so the same tables always give the same sample.  Features are
    computed where the documents are; only their fixed-size rows reach the driver.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.min(F.col("label").cast("string")).alias("label"))
    share = max_rows // max(1, labels.select("label").distinct().count())
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    order = Window.partitionBy("label", part).orderBy(F.xxhash64("doc_id"), "doc_id")
    # With very many classes a part gives one row, and only some parts give any.
    in_parts = labels.where(part < max(1, share))
    chosen = in_parts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max(1, share // PARTS)).select("doc_id", "label")

    def rows(batches: Iterator) -> Iterator:
        import pyarrow as pa

        drop_tokenizers()
        for batch in batches:
            found = [features(text).astype(np.float16).tobytes() for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["label", "row"])

    texts = docs.select("doc_id", "text").where(F.length("text") > 0).join(F.broadcast(chosen), "doc_id")
    table = texts.select("label", "text").mapInArrow(rows, "label string, row binary").toArrow()
    matrix = np.frombuffer(b"".join(table["row"].to_pylist()), dtype=np.float16)
    width = len(matrix) // max(1, table.num_rows)
    return matrix.reshape(table.num_rows, width).astype(np.float32), np.array(table["label"].to_pylist(), dtype=object)
