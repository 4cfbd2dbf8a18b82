import uuid

import pytest
from pyspark.sql import functions as F
from loadwright.plans.loads import incremental_load_by_indexed_key
from loadwright.sinks.catalog import table_append_by_name, table_overwrite
from loadwright.sinks.key_index import SUFFIX, refresh_key_index

KEYS = [None, None, 0, 1, 2, 7, 8, 9, 32767, 32768, 32769, 65536, -1, -8, -32767, -32768, -32769, 2**63 - 1, -(2**63), 5_000_000_000]


@pytest.fixture()
def table(spark):
    database = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {database}")
    return f"{database}.t"


def keyed(spark, keys, value="x", kind="long"):
    return spark.createDataFrame([(k, value) for k in keys], f"id {kind}, v string")


def test_load_appends_each_new_key_once_and_indexes_only_new_files(spark, table):
    incremental_load_by_indexed_key(keyed(spark, [1, 2, 2]), table, "id")
    first = incremental_load_by_indexed_key(keyed(spark, [2, 3, None, None], "y").select("v", "id"), table, "id")
    expected = sorted([(1, "x"), (2, "x"), (2, "x"), (3, "y"), (None, "y"), (None, "y")], key=str)
    assert sorted(map(tuple, first.collect()), key=str) == expected
    bitmaps = spark.table(f"{table}{SUFFIX}_id").where("bits IS NOT NULL")
    counted = bitmaps.select(F.bitmap_count("bits")).collect()
    assert sorted(n for (n,) in counted) == [0, 1, 2]  # 0: rows without a key
    again = incremental_load_by_indexed_key(keyed(spark, [2, 3, None], "z"), table, "id")
    assert sorted(map(tuple, again.collect()), key=str) == expected


def test_index_follows_other_writers_and_replaced_tables(spark, table):
    incremental_load_by_indexed_key(keyed(spark, [1]), table, "id")
    table_append_by_name(keyed(spark, [2]), table)
    assert incremental_load_by_indexed_key(keyed(spark, [1, 2, 3], "y"), table, "id").count() == 3
    table_overwrite(keyed(spark, [9]), table)
    out = incremental_load_by_indexed_key(keyed(spark, [1, 9], "z"), table, "id")
    assert sorted(map(tuple, out.collect())) == [(1, "z"), (9, "x")]


def test_index_needs_one_whole_number_key(spark, table):
    table_overwrite(spark.createDataFrame([("a",)], "id string"), table)
    with pytest.raises(TypeError):
        refresh_key_index(spark, table, "id")
