"""Append rows with unseen keys to a warehouse table, one micro-batch at a time.

The warehouse table itself is the state: each micro-batch keeps its first row
per key, drops keys the table already holds (a NULL-safe anti join that reads
only the table's key columns) and appends the rest by column name.  Progress
(which source files were consumed) is recorded in the stream's checkpoint.

A micro-batch that is replayed after a failure, say because the append
committed but the checkpoint did not, finds its keys already in the table and
appends nothing.  So restarts neither lose nor repeat rows, and the result does
not depend on how the source is cut into batches, provided the batches arrive
in the order that defines "first".
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadwright.operators.dedup import dedup_keep_first
from loadwright.operators.joins import anti_join_new_rows
from loadwright.sinks.catalog import finish_interrupted_write, table_append_by_name
from loadwright.sinks.key_index import refresh_key_index, rows_with_new_keys


def known_keys(target: DataFrame, batch_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target's keys that also occur in the batch; adaptive execution broadcasts a small batch."""
    found = target.select(*keys)
    wanted = batch_keys.toDF(*[f"__b_{k}" for k in keys])
    same = [found[k].eqNullSafe(wanted[f"__b_{k}"]) for k in keys]
    return found.join(wanted, reduce(Column.__and__, same), "left_semi")


def first_row_per_key_appender(
    table: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    output_columns: Sequence[str] | None = None,
    indexed: bool = False,
) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function: append each unseen key's first row to ``table``.

    ``prepare`` turns a raw micro-batch into rows (parsing, say) before the
    keys are compared; ``output_columns`` names the columns that are stored.
    ``indexed`` looks a single whole-number key up in the table's stored index
    instead of reading all of the table's keys for every batch.
    """
    if indexed and len(keys) != 1:
        raise ValueError(f"an index holds one key column, not {list(keys)}")

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = prepare(batch) if prepare else batch
        first = dedup_keep_first(rows, keys, order_by)
        if output_columns:
            first = first.select(*output_columns)
        finish_interrupted_write(spark, table)
        if not spark.catalog.tableExists(table):
            table_append_by_name(first, table)
            return
        first = first.persist()
        try:
            target = spark.table(table)
            if indexed:
                new = rows_with_new_keys(first, refresh_key_index(spark, table, keys[0]), keys[0])
            else:
                seen = known_keys(target, first.select(*keys).distinct(), keys)
                new = anti_join_new_rows(first, seen, keys, null_safe=True)
            table_append_by_name(new.select(*target.columns), table)
        finally:
            first.unpersist()

    return append_batch


def start_new_key_appender(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    checkpoint_location: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    output_columns: Sequence[str] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    indexed: bool = False,
) -> StreamingQuery:
    """Start the appender over a streaming ``source``.

    With ``available_now`` the query consumes everything that has arrived and
    stops (a scheduled incremental run); otherwise it runs continuously with a
    ``processing_time`` trigger.
    """
    writer = (
        source.writeStream.foreachBatch(
            first_row_per_key_appender(table, keys, order_by, prepare, output_columns, indexed)
        )
        .option("checkpointLocation", checkpoint_location)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
