"""CSV files whose quoted fields hold line breaks, read by many tasks each.

A line begins inside quotes if the number of quotes before it is odd.  So a first pass counts
the quotes of every block of a file, and the running total tells each block whether it
begins inside quotes.  Then every block finds its own records.  A record that crosses
blocks comes out in pieces, which are put together at the end.

Unlike Spark's `multiLine` option, this never hands a whole file to one task.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwright.functions.csvtext import csv_field_value, csv_fields
from loadwright.session import checkpoint_root, share_package

PIECES = "file string, block long, place int, header boolean, record string"
#: Places of a piece: the end of a record that began in an earlier block, a whole record, the start of one.
END, WHOLE, START = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")]
    return spark.read.option("lineSep", "\n").text(path).select(*place, F.col("value").alias("line"))


def _blocks(lines: DataFrame) -> DataFrame:
    """One row per block of a file: whether it begins inside quotes, and a file's first line in its first block."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum(quotes).alias("quotes"), F.first(F.when(F.col("block") == 0, F.col("line"))).alias("first"))
    inside = F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1
    checkpoint_root(lines.sparkSession)
    return blocks.select("file", "block", "first", inside.alias("inside")).checkpoint()


def _find_records(batches: Iterator) -> Iterator:
    """Join the lines of each record; the lines of a block arrive together and in order."""
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    current, open_lines, place, header, odd = None, [], WHOLE, False, False

    def piece(kind: int) -> pa.RecordBatch:
        file, block = current
        row = {"file": [file], "block": [block], "place": [kind], "header": [header], "record": ["\n".join(open_lines)]}
        return pa.RecordBatch.from_pydict(row, schema=schema)

    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("place", pa.int32()), ("header", pa.bool_()), ("record", pa.string())])
    for batch in batches:
        files, blocks, lines, inside = batch.columns
        starts = blocks.to_numpy()
        names = pc.dictionary_encode(files)
        codes = names.indices.to_numpy()
        cuts = np.flatnonzero((starts[1:] != starts[:-1]) | (codes[1:] != codes[:-1])) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)], strict=True):
            if low == high:
                continue
            here = (files[low].as_py(), int(starts[low]))
            if here != current:
                if open_lines:
                    yield piece(END if place == END else START)
                odd = inside[low].as_py()
                current, open_lines, place, header = here, [], END if odd else WHOLE, here[1] == 0
            part = lines.slice(low, high - low)
            ends_odd = (np.cumsum(pc.count_substring(part, '"').to_numpy()) + odd) % 2 == 1
            odd = bool(ends_odd[-1])
            last = np.flatnonzero(~ends_odd)  # lines that end a record
            if not len(last):
                open_lines += part.to_pylist()
                continue
            done = 0
            if open_lines or place == END or header:  # the first record here needs its own place or mark
                done = int(last[0]) + 1
                open_lines += part.slice(0, done).to_pylist()
                yield piece(place)
                open_lines, place, header = [], WHOLE, False
            offsets = np.concatenate([[done], last[last >= done] + 1]).astype(np.int32)
            if len(offsets) > 1:
                records = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), part), "\n")
                n = len(records)
                fixed = [pa.repeat(pa.scalar(v, t), n) for v, t in ((here[0], pa.string()), (here[1], pa.int64()), (WHOLE, pa.int32()), (False, pa.bool_()))]
                yield pa.RecordBatch.from_arrays([*fixed, records], schema=schema)
            open_lines = part.slice(int(offsets[-1])).to_pylist()
    if open_lines:
        yield piece(END if place == END else START)


def _records(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """The records of CSV files as text (`file`, `header`, `record`); `header` marks each file's first one."""
    # One short row per block of 128 MB or so: some 80 MB for a petabyte of text.  A shuffle would mix the lines up.
    known = F.broadcast(blocks.select("file", "block", "inside"))
    recut = F.raise_error(F.lit("the files were cut differently in two reads; set spark.sql.files.minPartitionNum")).cast("boolean")
    marked = lines.join(known, ["file", "block"], "left").select("file", "block", "line", F.coalesce("inside", recut).alias("inside"))
    pieces = marked.mapInArrow(_find_records, PIECES)
    whole = pieces.where(F.col("place") == WHOLE).select("file", "header", "record")
    # At most two pieces per block.  A record's start opens a group; later blocks' pieces belong to it.
    in_order = Window.partitionBy("file").orderBy("block", "place")
    grouped = pieces.where(F.col("place") != WHOLE).withColumn("number", F.sum((F.col("place") == START).cast("long")).over(in_order))
    ordered = F.array_sort(F.collect_list(F.struct("block", "place", "record")))
    crossing = grouped.groupBy("file", "number").agg(F.bool_or("header").alias("header"), F.array_join(ordered["record"], "\n").alias("record"))
    return whole.unionByName(crossing.drop("number"))


def scan_multiline_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Typed rows of CSV files with a header line each, whose quoted fields may hold line breaks.

    Records end at a line feed outside quotes, wherever the files are cut into blocks.
    Columns are found by the names in each file's header; a column that it lacks is null.
    An empty field is null, a quoted one is an empty text.  Values that do not fit their type
    are null.  Blank lines outside quotes are skipped, and an unclosed quote makes the rest
    of its file one record.  The files are read once before this returns, and twice by its result.
    """
    share_package(spark)
    lines = _lines(spark, path)
    blocks = _blocks(lines)
    names = F.transform(csv_fields("first"), lambda raw: csv_field_value(raw, []))
    places = F.array(*(F.nullif(F.array_position(names, F.lit(field.name)), F.lit(0)).cast("int") for field in schema))
    # One short row per file.  A shuffle by file would hand all rows of a file to one task.
    headers = F.broadcast(blocks.where("block = 0").select("file", places.alias("places")))
    values = F.transform(csv_fields("record"), lambda raw: csv_field_value(raw, [""]))
    rows = _records(lines, blocks).where(~F.col("header") & (F.col("record") != "")).select("file", values.alias("values"))
    found = [F.try_element_at("values", F.col("places")[i]) for i in range(len(schema))]
    typed = [value.try_cast(field.dataType).alias(field.name) for value, field in zip(found, schema, strict=True)]
    return rows.join(headers, "file").select(*typed)
