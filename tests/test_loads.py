import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from loadwright.plans.loads import (
    full_load,
    incremental_load_by_key,
    incremental_load_by_mark,
    upsert_latest_source_version,
    upsert_newer_wins,
)
from loadwright.sinks.catalog import bucketing
from loadwright.sinks import table_append_by_name, table_append_by_position, table_overwrite
from loadwright.storage import move
from loadwright.sources import csv_scan


def fresh_db(spark):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_incremental_by_key_twice_with_null_keys(spark):
    db = fresh_db(spark)
    table = f"{db}.t"
    table_overwrite(spark.createDataFrame([(1, "old"), (None, "old")], "k int, v string"), table)
    src = spark.createDataFrame([(1, "new"), (2, "a"), (2, "b"), (None, "new")], "k int, v string")
    first = rows(incremental_load_by_key(src, table, ["k"]), "k", "v")
    second = rows(incremental_load_by_key(src, table, ["k"]), "k", "v")
    assert first == second == sorted([(1, "old"), (None, "old"), (2, "a"), (2, "b")], key=str)


def test_incremental_by_key_matches_columns_by_name(spark):
    db = fresh_db(spark)
    table = f"{db}.t"
    table_overwrite(spark.createDataFrame([("x", 1)], "v string, k int"), table)
    src = spark.createDataFrame([(2, "y")], "k int, v string")
    out = incremental_load_by_key(src, table, ["k"])
    assert out.columns == ["v", "k"]
    assert rows(out, "k", "v") == [(1, "x"), (2, "y")]


@pytest.mark.parametrize("state", ["missing", "empty"])
def test_loads_into_missing_or_empty_target_take_everything(spark, state):
    src = spark.createDataFrame([(1, "a"), (2**33, "b")], "k bigint, v string")
    for load in (lambda t: incremental_load_by_key(src, t, ["k"]), lambda t: incremental_load_by_mark(src, t, "k")):
        table = f"{fresh_db(spark)}.t"
        if state == "empty":
            table_overwrite(src.limit(0), table)
        assert rows(load(table), "k") == [(1,), (2**33,)]


def test_incremental_by_mark_skips_late_rows(spark):
    table = f"{fresh_db(spark)}.t"
    table_overwrite(spark.createDataFrame([(1,), (3,)], "k bigint"), table)
    src = spark.createDataFrame([(1,), (2,), (3,), (4,)], "k bigint")
    assert rows(incremental_load_by_mark(src, table, "k"), "k") == [(1,), (3,), (4,)]
    assert rows(incremental_load_by_mark(src, table, "k"), "k") == [(1,), (3,), (4,)]


def test_mark_load_stopped_partway_leaves_no_rows(spark):
    table = f"{fresh_db(spark)}.t"
    table_overwrite(spark.createDataFrame([(1, "a")], "k bigint, v string"), table)
    src = spark.range(2, 400, numPartitions=6).select(F.col("id").alias("k"), F.lit("n").alias("v"))
    # Fails in one task while the others have already written their files.
    failing = src.withColumn("v", F.when(F.col("k") == 399, F.raise_error(F.lit("stop")).cast("string")).otherwise("v"))
    with pytest.raises(Exception):
        incremental_load_by_mark(failing, table, "k")
    assert spark.table(table).count() == 1
    assert incremental_load_by_mark(src, table, "k").count() == 399


def test_append_by_position_and_by_name(spark):
    db = fresh_db(spark)
    pos, name = f"{db}.pos", f"{db}.name"
    for t in (pos, name):
        table_overwrite(spark.createDataFrame([("x0", "y0")], "x string, y string"), t)
    inp = spark.createDataFrame([("Y", "X")], "y string, x string")
    table_append_by_position(inp, pos)
    table_append_by_name(inp, name)
    assert rows(spark.table(pos), "x", "y") == [("Y", "X"), ("x0", "y0")]
    assert rows(spark.table(name), "x", "y") == [("X", "Y"), ("x0", "y0")]
    with pytest.raises(Exception):
        table_append_by_position(inp, f"{db}.missing")
    with pytest.raises(Exception):
        table_append_by_name(inp.withColumn("z", F.lit(1)), name)


def test_replace_table_from_itself(spark):
    table = f"{fresh_db(spark)}.t"
    table_overwrite(spark.createDataFrame([(1,), (2,)], "k int"), table)
    table_overwrite(spark.table(table).withColumn("k", F.col("k") * 10), table)
    assert rows(spark.table(table), "k") == [(10,), (20,)]


def test_upserts_are_idempotent(spark):
    table = f"{fresh_db(spark)}.t"
    table_overwrite(spark.createDataFrame([(1, 5, "t1"), (9, 1, "t9"), (9, 2, "t9b")], "id int, seq int, v string"), table)
    src = spark.createDataFrame([(1, 1, "s1a"), (1, 3, "s1b"), (2, 1, "s2")], "id int, seq int, v string")
    first = rows(upsert_latest_source_version(src, table, "id", "seq"), "id", "v")
    second = rows(upsert_latest_source_version(src, table, "id", "seq"), "id", "v")
    assert first == second == [(1, "s1b"), (2, "s2"), (9, "t9b")]

    people = f"{fresh_db(spark)}.p"
    d = dt.datetime
    table_overwrite(spark.createDataFrame([(1, "old", d(2024, 1, 1)), (2, "keep", d(2024, 6, 1)), (3, "only", d(2024, 1, 1))], "id int, v string, u timestamp"), people)
    src = spark.createDataFrame([(1, "new", d(2024, 2, 1)), (2, "stale", d(2024, 1, 1)), (4, "add", d(2024, 1, 1))], "id int, v string, u timestamp")
    a = rows(upsert_newer_wins(src, people, "id", "u"), "id", "v")
    b = rows(upsert_newer_wins(src, people, "id", "u"), "id", "v")
    assert a == b == [(1, "new"), (2, "keep"), (3, "only"), (4, "add")]


def test_full_load_replaces_rows_and_schema(spark):
    table = f"{fresh_db(spark)}_new.t"
    full_load(spark.createDataFrame([("a",)], "s string"), table)
    out = full_load(spark.createDataFrame([(1, 2.5)], "k int, x double"), table)
    assert out.dtypes == [("k", "int"), ("x", "double")] and out.count() == 1


def test_csv_scan_quotes_tokens_and_order(spark, scratch):
    path = os.path.join(scratch, "in.csv")
    # Made-up CSV covering quoting and missing-value cases.
    with open(path, "w") as f:
        f.write('ID,NAME,AMT\n1,"a, b",NA\n2,"say ""hi""",\n3,"two\nlines",5\n')
    plain = csv_scan(spark, path, multiline=True)
    got = rows(plain, "ID", "NAME", "AMT")
    assert got == sorted([(1, "a, b", None), (2, 'say "hi"', None), (3, "two\nlines", 5)], key=str)
    ordered = csv_scan(spark, path, schema="ID bigint, NAME string, AMT int", with_order=True, multiline=True)
    assert [r.ID for r in ordered.orderBy("_file", "_block", "_row").collect()] == [1, 2, 3]


def test_interrupted_swap_is_completed_by_the_next_merge(spark):
    db = fresh_db(spark)
    table = f"{db}.t"
    # State after a merge stopped between dropping the old table and renaming the new one.
    table_overwrite(spark.createDataFrame([(1, 2, "merged")], "id int, seq int, v string"), f"{db}.t__replacement_00000000000000000002_a")
    src = spark.createDataFrame([(1, 2, "merged"), (3, 1, "new")], "id int, seq int, v string")
    out = upsert_latest_source_version(src, table, "id", "seq")
    assert rows(out, "id", "v") == [(1, "merged"), (3, "new")]
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect()] == ["t"]


def test_failed_overwrite_keeps_the_old_table(spark):
    db = fresh_db(spark)
    full_load(spark.createDataFrame([(1,)], "k int"), f"{db}.t")
    failing = spark.range(0, 500, numPartitions=4).select(F.when(F.col("id") == 450, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        full_load(failing, f"{db}.t")
    assert rows(spark.table(f"{db}.t"), "k") == [(1,)]
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN {db}").collect()] == ["t"]


@pytest.mark.parametrize("load", [lambda s, t: incremental_load_by_key(s, t, ["id"]), lambda s, t: incremental_load_by_mark(s, t, "id")])
def test_loads_finish_an_interrupted_replacement_with_the_latest_table(spark, load):
    db = fresh_db(spark)
    for time, value in ((3, "latest"), (2, "stale")):
        table_overwrite(spark.createDataFrame([(1, value)], "id int, v string"), f"{db}.t__replacement_{time:020d}_{9 - time}")
    out = load(spark.createDataFrame([(1, "source"), (2, "new")], "id int, v string"), f"{db}.t")
    assert rows(out, "id", "v") == [(1, "latest"), (2, "new")]


def test_merge_keeps_the_buckets(spark):
    table = f"{fresh_db(spark)}.t"
    full_load(spark.createDataFrame([(1, 1), (2, 1)], "id int, seq int"), table, bucket_by=("id", 4))
    upsert_latest_source_version(spark.createDataFrame([(2, 2)], "id int, seq int"), table, "id", "seq")
    assert bucketing(spark, table) == ("id", 4)


@pytest.mark.parametrize("moved", [0, 1, 3])
@pytest.mark.parametrize("load", [lambda s, t: incremental_load_by_key(s, t, ["id"]), lambda s, t: incremental_load_by_mark(s, t, "id")])
def test_half_done_append_is_finished_before_the_next_load(spark, monkeypatch, load, moved):
    table = f"{fresh_db(spark)}.t"
    full_load(spark.range(10), table)
    source = spark.range(0, 40, numPartitions=4)
    done = []

    def stopping(spark, path, place):
        if len(done) == moved:
            raise OSError("stopped")
        done.append(place)
        move(spark, path, place)

    monkeypatch.setattr("loadwright.sinks.catalog.move", stopping)
    with pytest.raises(OSError, match="stopped"):
        load(source, table)
    monkeypatch.undo()
    for _ in range(2):
        assert rows(load(source, table), "id") == rows(source, "id")
    assert rows(full_load(spark.range(3), table), "id") == [(0,), (1,), (2,)]


def test_append_keeps_the_buckets(spark):
    table = f"{fresh_db(spark)}.t"
    full_load(spark.range(10), table, bucket_by=("id", 4))
    table_append_by_name(spark.range(10, 20), table)
    assert rows(spark.table(table).where("id = 13"), "id") == [(13,)] and spark.table(table).count() == 20
    assert bucketing(spark, table) == ("id", 4)
