import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from loadwright.plans.history import merge_versions
from loadwright.plans.loads import upsert_latest_source_version, upsert_newer_wins
from loadwright.sinks.parts import PART, load_in_parts, read_parts


@pytest.fixture()
def table(spark):
    database = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database}")
    return f"{database}.t"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def files_by_part(spark, table):
    found = spark.table(table).select(PART, F.input_file_name()).distinct().collect()
    return {(part, path) for part, path in found}


def numbered(spark, keys, seq, value):
    return spark.createDataFrame([(k, seq, value) for k in keys], "id long, seq long, v string")


def test_merge_writes_only_changed_parts(spark, table):
    load_in_parts(numbered(spark, range(100), 1, "old"), table, "id", rows_per_part=10)
    before = files_by_part(spark, table)
    assert len({part for part, _ in before}) == 10
    source = numbered(spark, range(0, 35), 1, "old").union(numbered(spark, [12, 105, -3], 2, "new"))
    out = upsert_latest_source_version(source, table, "id", "seq")
    expected = {k: (k, 1, "old") for k in range(100)} | {k: (k, 2, "new") for k in (12, 105, -3)}
    assert out.columns == ["id", "seq", "v"] and rows(out) == sorted(expected.values(), key=str)
    after = files_by_part(spark, table)
    assert {part for part, _ in after - before} == {1, 10, -1}
    upsert_latest_source_version(source, table, "id", "seq")
    assert files_by_part(spark, table) == after


def test_merge_in_parts_equals_a_whole_merge_with_null_and_repeated_keys(spark, table):
    old = spark.createDataFrame([(1, 5, "a"), (1, 5, "a"), (None, 1, "b"), (30, 9, "c")], "id int, seq int, v string")
    new = spark.createDataFrame([(1, 4, "x"), (None, 2, "y"), (None, 2, "z"), (31, None, None)], "id int, seq int, v string")
    load_in_parts(old, table, "id", rows_per_part=1)
    old.write.saveAsTable(f"{table}_whole")
    merged = [rows(upsert_newer_wins(new, name, "id", "seq")) for name in (table, f"{table}_whole")]
    assert merged[0] == merged[1] == sorted([(1, 5, "a"), (None, 2, "y"), (30, 9, "c"), (31, None, None)], key=str)


def test_stopped_merge_leaves_every_part_complete(spark, table):
    load_in_parts(numbered(spark, range(40), 1, "old"), table, "id", rows_per_part=10)
    source = numbered(spark, range(40), 2, "new")
    failing = source.withColumn("v", F.when(F.col("id") == 33, F.raise_error(F.lit("stop")).cast("string")).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stop"):
        upsert_latest_source_version(failing, table, "id", "seq")
    assert rows(read_parts(spark, table)) == rows(numbered(spark, range(40), 1, "old"))
    assert rows(upsert_latest_source_version(source, table, "id", "seq")) == rows(source)


def test_parts_need_a_whole_number_key_and_take_empty_tables(spark, table):
    with pytest.raises(TypeError):
        load_in_parts(spark.createDataFrame([("a",)], "id string"), table, "id")
    assert load_in_parts(numbered(spark, [], 1, ""), table, "id").count() == 0
    assert rows(upsert_latest_source_version(numbered(spark, [7], 1, "new"), table, "id", "seq")) == [(7, 1, "new")]


def people(spark, *entries):
    """Made-up people: key, day of the last change, city."""
    return spark.createDataFrame([(k, dt.datetime(2024, 1, day), city) for k, day, city in entries], "id long, changed timestamp_ntz, city string")


def test_versions_get_validity_periods(spark, table):
    day = lambda d: dt.datetime(2024, 1, d)
    merge_versions(people(spark, (1, 1, "Rome"), (2, 3, "Oslo"), (3, 5, "Bonn")), table, "id", "changed", rows_per_part=1)
    source = people(spark, (1, 4, "Paris"), (2, 3, "Bergen"), (3, 2, "Late"), (4, 1, "Lima"))
    expected = sorted([
        (1, day(1), "Rome", day(1), day(4), False),
        (1, day(4), "Paris", day(4), None, True),
        (2, day(3), "Bergen", day(3), None, True),
        (3, day(5), "Bonn", day(5), None, True),
        (4, day(1), "Lima", day(1), None, True),
    ], key=str)
    assert rows(merge_versions(source, table, "id", "changed")) == expected
    files = files_by_part(spark, table)
    assert rows(merge_versions(source, table, "id", "changed")) == expected and files_by_part(spark, table) == files
    third = merge_versions(people(spark, (1, 9, "Cork"), (1, 7, "Ghent"), (1, 9, "Cork")), table, "id", "changed")
    assert [(r.city, r.valid_to) for r in third.where("id = 1").orderBy("valid_from").collect()] == [
        ("Rome", day(4)), ("Paris", day(7)), ("Ghent", day(9)), ("Cork", None)]
