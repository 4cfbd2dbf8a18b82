import csv
import os
import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loadwright.sources.multiline import scan_multiline_csv

SCHEMA = StructType([StructField("id", LongType()), StructField("note", StringType()), StructField("place", StringType())])


@pytest.fixture(params=[7, 64, 1000, 128 << 20])
def block_size(request, spark):
    """Cut files into blocks of so many bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": request.param, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield request.param
    for name, value in before.items():
        spark.conf.set(name, value)


def found(spark, path):
    return sorted(map(tuple, scan_multiline_csv(spark, str(path), SCHEMA).collect()), key=str)


def test_records_do_not_depend_on_blocks(spark, scratch, block_size):
    """Made-up notes with quotes, commas and line breaks; the csv module reads them back."""
    random.seed(5)
    size = {7: 12, 64: 60}.get(block_size, 1500)
    notes = ["".join(random.choices(['a', 'é', ' ', ',', '"', '\n', '\n\n', '\r', '\\'], k=random.choice([1, 5, 60]))) for _ in range(size)]
    file = Path(scratch, "claims.csv")
    with file.open("w", newline="") as out:
        writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_NONNUMERIC)
        writer.writerow(["place", "id", "note"])
        writer.writerows([f"p{i}", i, note] for i, note in enumerate(notes))
    assert found(spark, file) == sorted([(i, note, f"p{i}") for i, note in enumerate(notes)], key=str)


def test_odd_files(spark, scratch, block_size):
    Path(scratch, "a.csv").write_text('id,note\n1,""\n2,\n\nx,"\n\n"\n3')
    Path(scratch, "b.csv").write_text('note,place,id\n"open, never\nclosed')
    Path(scratch, "c.csv").write_text("id,note,place\n")
    Path(scratch, "d.csv").write_text("")
    expected = [(1, "", None), (2, None, None), (None, "\n\n", None), (3, None, None), (None, '"open', " never\nclosed")]
    assert found(spark, scratch) == sorted(expected, key=str)


@pytest.mark.parametrize("block_size", [1000], indirect=True)
def test_many_tasks_keep_the_rows_of_one_file(spark, scratch, block_size):
    Path(scratch, "claims.csv").write_text("id,note\n" + "".join(f'{i},"a\nb"\n' for i in range(2000)))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # Spark takes what comes from a large file for large
    try:
        rows = scan_multiline_csv(spark, scratch, SCHEMA)
        counts = [row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(counts) == 2000 and max(counts) < 500


def test_workers_need_no_installed_package(scratch):
    """A session started in another folder, where Python workers do not find the package by themselves."""
    Path(scratch, "claims.csv").write_text('id,note\n1,"a\nb"\n')
    job = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from pyspark.sql import SparkSession
from loadwright.sources.multiline import scan_multiline_csv
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
schema = spark.createDataFrame([], "id long, note string").schema
assert scan_multiline_csv(spark, {str(Path(scratch, "claims.csv"))!r}, schema).collect() == [(1, "a\\nb")]
"""
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH" and not name.startswith(("PYSPARK_", "SPARK_"))}
    done = subprocess.run([sys.executable, "-c", job], cwd=scratch, env=environment, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
