"""The streaming appender: batches, restarts and replays."""

import os
import uuid


from loadwright.sinks import table_overwrite
from loadwright.streaming import first_row_per_key_appender, start_new_key_appender


def test_appender_over_arriving_files_with_restarts(spark, scratch):
    db = f"s_{uuid.uuid4().hex[:8]}"
    table = f"{db}.t"
    table_overwrite(spark.createDataFrame([(1, 0, "loaded")], "k int, seq int, v string"), table)
    batches = [
        [(1, 1, "dup of loaded"), (2, 2, "first 2"), (2, 3, "second 2")],
        [(3, 4, "first 3"), (2, 5, "late 2"), (None, 6, "null a")],
        [(None, 7, "null b"), (4, 8, "first 4"), (3, 9, "late 3")],
    ]
    landing, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "cp")
    schema = "k int, seq int, v string"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/arrival-{i}")
        source = spark.readStream.schema(schema).parquet(f"{landing}/*")
        start_new_key_appender(source, table, ["k"], ["seq"], checkpoint).awaitTermination()
    got = sorted((r.k, r.v) for r in spark.table(table).collect() if r.k is not None)
    nulls = [r.v for r in spark.table(table).collect() if r.k is None]
    assert got == [(1, "loaded"), (2, "first 2"), (3, "first 3"), (4, "first 4")]
    assert nulls == ["null a"]


def test_replayed_batch_appends_nothing(spark):
    db = f"s_{uuid.uuid4().hex[:8]}"
    table = f"{db}.t"
    table_overwrite(spark.createDataFrame([(1, 0)], "k int, seq int"), table)
    fn = first_row_per_key_appender(table, ["k"], ["seq"])
    batch = spark.createDataFrame([(2, 1), (2, 2), (3, 3)], "k int, seq int")
    fn(batch, 0)
    fn(batch, 0)
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, 0), (2, 1), (3, 3)]


def test_replay_with_null_keys_and_repeats(spark):
    table = f"s_{uuid.uuid4().hex[:8]}.t"
    table_overwrite(spark.createDataFrame([(1, 0), (None, 0)], "k int, seq int"), table)
    fn = first_row_per_key_appender(table, ["k"], ["seq"])
    batch = spark.createDataFrame([(1, 5), (2, 1), (2, 2), (None, 3), (3, 3)], "k int, seq int")
    fn(batch, 0)
    fn(batch, 0)
    assert sorted((tuple(r) for r in spark.table(table).collect()), key=str) == sorted([(1, 0), (None, 0), (2, 1), (3, 3)], key=str)
