"""Token ids of a corpus as compressed files in document order.

A store is a folder of Parquet files.  Each row is a segment: the keys and lengths of
consecutive documents, and their ids compressed by `idcoder` in checksummed blocks that
decode on their own.  Parquet commits whole task outputs, so a lost executor or a
repeated task leaves no partial or doubled segment.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.tokens import load_tokenizer

SEGMENT_IDS = 1 << 23
SEGMENT = (
    "part int, segment int, doc_ids array<long>, doc_tokens array<long>, n_ids long, block_ids int, symbols binary, "
    "frequencies binary, block_words binary, block_crc32 binary, words binary"
)


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode `docs` (doc_id, text), add `end_id` to each, and write them to a new folder in ascending doc_id order.

    A null or empty text is `end_id` alone; repeated rows are stored as often as they
    occur; other columns are ignored.
    """

    def encode(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        from loadwright.llm.idcoder import compress

        tokens, tail = load_tokenizer(tokenizer), np.array([end_id], dtype="<u4").tobytes()
        part, number = TaskContext.get().partitionId(), 0
        keys, encoded, size = [], [], 0

        def segment():
            packed = compress(np.frombuffer(b"".join(encoded), dtype="<u4"))
            row = {"part": part, "segment": number, "doc_ids": keys, "doc_tokens": [len(x) // 4 for x in encoded]} | vars(packed)
            return pa.RecordBatch.from_pylist([row], schema=layout)

        layout = pa.schema(
            [("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]
            + [("n_ids", pa.int64()), ("block_ids", pa.int32())]
            + [(name, pa.binary()) for name in ("symbols", "frequencies", "block_words", "block_crc32", "words")]
        )
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                keys.append(key)
                encoded.append(tokens.encode(text.as_py()) + tail)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment()
                    number, keys, encoded, size = number + 1, [], [], 0
        if keys:
            yield segment()

    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, SEGMENT).write.parquet(path)


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it) and ids (little-endian unsigned 32-bit).

    Reading fails where a block does not match its checksum.
    """

    def decode(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        from loadwright.llm.idcoder import Segment, decompress

        for batch in batches:
            for row in batch.to_pylist():
                ids = decompress(Segment(**{name: row[name] for name in Segment.__dataclass_fields__}))
                ends = np.cumsum(row["doc_tokens"], dtype=np.int64)
                starts = np.append(0, ends[:-1])
                stream = ids.tobytes()
                for first in range(0, len(ends), 2000):
                    a, b = starts[first : first + 2000], ends[first : first + 2000]
                    pieces = [stream[4 * i : 4 * j] for i, j in zip(a.tolist(), b.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"][first : first + 2000], pa.int64()), pa.array(a + row["before"]), pa.array(pieces, pa.binary())],
                        names=["doc_id", "start", "ids"],
                    )

    stored = spark.read.schema(SEGMENT).parquet(path)
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("in_part"))
    before_part = parts.select("part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before_part"))
    in_order = Window.partitionBy("part").orderBy("segment")
    before = (
        sizes.withColumn("before_segment", F.sum("n_ids").over(in_order) - F.col("n_ids"))
        .join(before_part, "part")
        .select("part", "segment", (F.col("before_part") + F.col("before_segment")).alias("before"))
    )
    return stored.join(before, ["part", "segment"]).mapInArrow(decode, "doc_id long, start long, ids binary")
