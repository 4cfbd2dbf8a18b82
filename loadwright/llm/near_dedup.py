"""Near-duplicate documents by consistent weighted sampling over TF-IDF weighted shingles.

A document is the weighted set of its five-word shingles.  A shingle's weight is how often
it occurs in the text, times a factor that falls with the number of texts it occurs in.
Each of a text's samples equals another text's with a probability equal to their weighted
Jaccard similarity.  Bands of samples that agree put texts in common buckets, and pairs
from a bucket are verified on their whole texts.

Each text first meets the one that comes first in most of its buckets, which joins most
copies without expanding any bucket into its pairs.  Then all pairs of a bucket that are
still in different groups are compared.  Large buckets are cut into blocks of bounded size
for this, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwright.llm.lookups import KEY_BITS, REQUESTS, answer, answers_in_order, ask, distinct_keys, shard_bits, text_chunks
from loadwright.llm.words import mix, window_hashes, word_hashes, word_spans
from loadwright.session import run_folder

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 16, 4
#: Bytes of text for each different shingle of a chunk, at least; the number of shards follows from it.
BYTES_PER_SHINGLE = 5
#: Shingles share their random draws by the low bits of their hashes.
DRAW_BITS = 14
#: Members of a center that one task compares with it.
BLOCK = 2000
#: About how many distinct shingles a block of a bucket's texts has, which bounds the memory of the task where two blocks meet.
BLOCK_SHINGLES = 1 << 18


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text as ascending 64-bit hashes, and how often each occurs.

    A text of fewer words than a shingle counts as one shingle, and one without words has none.
    """
    raw = np.frombuffer(text, dtype=np.uint8)
    words = word_hashes(raw, *word_spans(raw))
    return np.unique(window_hashes(words, min(SHINGLE_WORDS, max(1, len(words)))), return_counts=True)


def weigh(counts: np.ndarray, spread: np.ndarray, n_texts: int) -> np.ndarray:
    """Weights of shingles by how often they occur in a text and in how many of all texts: count * ln(1 + all / spread)."""
    return (counts * np.log1p(n_texts / spread)).astype(np.float32)


@lru_cache(maxsize=1)
def draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Steps, offsets and logarithms of scales, drawn for every sample and every value of a shingle's low bits."""
    random = np.random.default_rng(20)
    shape = 1 << DRAW_BITS, BANDS * ROWS
    return (
        random.gamma(2, size=shape).astype(np.float32),
        random.uniform(size=shape).astype(np.float32),
        np.log(random.gamma(2, size=shape)).astype(np.float32),
    )


def band_keys(hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, from the samples of a weighted set that is not empty."""
    step, offset, scale = draws()
    log_weights = np.log(weights, dtype=np.float32)[:, None]
    lowest, chosen = np.full(BANDS * ROWS, np.inf, dtype=np.float32), np.zeros(BANDS * ROWS, dtype=np.uint64)
    for first in range(0, len(hashes), 4096):
        some = hashes[first : first + 4096]
        at = (some & np.uint64((1 << DRAW_BITS) - 1)).astype(np.int64)
        steps, offsets = step[at], offset[at]
        level = np.floor(log_weights[first : first + 4096] / steps + offsets)
        rank = scale[at] - steps * (level - offsets + 1)
        best = rank.argmin(axis=0)
        found = rank[best, np.arange(BANDS * ROWS)]
        sample = mix(some[best] + level[best, np.arange(BANDS * ROWS)].astype(np.int64).view(np.uint64))
        chosen = np.where(found < lowest, sample, chosen)
        lowest = np.minimum(found, lowest)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in chosen.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets (ascending hashes, weights); 1 for two empty ones."""
    _, at, there = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][at], other[1][there]).sum(dtype=float)
    total = one[1].sum(dtype=float) + other[1].sum(dtype=float) - shared
    return shared / total if total else 1.0


def shingles_of(texts: list[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text's distinct shingles; the keys of all of them in ascending order; and the place there of every text's shingles in turn."""
    found = [shingles(text)[0] for text in texts]
    keys, place = distinct_keys((np.concatenate(found) >> np.uint64(64 - KEY_BITS)).astype(np.int64))
    return found, keys, place


def pack_texts(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) in chunks of bounded size, with the number of their different shingles."""

    def pack_chunk(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        for chunk, (doc_ids, texts) in text_chunks(batches):
            packed = zstandard.compress(b"".join(texts), 3)
            row = [[chunk], [doc_ids], [[len(text) for text in texts]], [packed]]
            kinds = pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(row, kinds, strict=True)], names=["chunk", "doc_ids", "sizes", "packed"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(pack_chunk, "chunk long, doc_ids array<long>, sizes array<long>, packed binary")


def unpack_texts(row: dict) -> list[bytes]:
    import zstandard

    text = zstandard.decompress(row["packed"])
    ends = np.cumsum(row["sizes"]).tolist()
    return [text[end - size : end] for end, size in zip(ends, row["sizes"], strict=True)]


def sample_bands(chunks: DataFrame, n_texts: int) -> DataFrame:
    """Every document of `chunks` with a digest of its text, its number of shingles, in how many texts each occurs, and band keys.

    A text without words has no keys.
    """
    n_bytes = chunks.agg(F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    bits = shard_bits(n_bytes // BYTES_PER_SHINGLE)

    def ask_counts(batches: Iterator) -> Iterator:
        for batch in batches:
            for row in batch.to_pylist():
                _, keys, place = shingles_of(unpack_texts(row))
                if len(keys):
                    yield ask(row["chunk"], keys, np.bincount(place), bits)

    def sample(table, answers):
        import pyarrow as pa

        row = table.to_pylist()[0]
        texts, rows, first = unpack_texts(row), [], 0
        spreads = answers_in_order(answers)[shingles_of(texts)[2]]
        for doc_id, text in zip(row["doc_ids"], texts, strict=True):
            hashes, counts = shingles(text)
            spread = spreads[first : first + len(hashes)]
            first += len(hashes)
            keys = band_keys(hashes, weigh(counts, spread, n_texts)) if len(hashes) else np.zeros(0, dtype=np.int64)
            rows.append((doc_id, sha256(text).digest(), len(hashes), spread, keys))
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        names = ["doc_id", "digest", "n_shingles", "spread", "keys"]
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], names=names)

    answers = answer(chunks.mapInArrow(ask_counts, REQUESTS))
    both = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))
    return both.applyInArrow(sample, "doc_id long, digest binary, n_shingles long, spread array<long>, keys array<long>")


def verify(pairs: DataFrame, texts: DataFrame, n_texts: int, min_similarity: float) -> DataFrame:
    """Those of the distinct `pairs` (doc_id, center) whose whole texts are similar enough.

    The members of a center are compared in blocks, each with its own copy of the center's
    text, and stream past it: memory holds two texts at a time.
    """

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        center, center_set = None, None
        for batch in batches:
            found = []
            for one, doc_id, text, spread in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), batch.column(3), strict=True):
                hashes, counts = shingles(text.as_py().encode())
                weighted = hashes, weigh(counts, spread.values.to_numpy(), n_texts)
                if doc_id == one:
                    center, center_set = one, weighted
                elif one == center and similarity(weighted, center_set) >= min_similarity:
                    found.append((doc_id, one))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], names=["doc_id", "center"])

    blocks = pairs.groupBy("center").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = pairs.join(blocks, "center").select("center", "doc_id", F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"))
    copies = members.select("center", F.col("center").alias("doc_id"), "block").distinct()
    rows = members.unionByName(copies).join(texts, "doc_id")
    placed = rows.repartition("center", "block").sortWithinPartitions("center", "block", F.col("doc_id") != F.col("center"))
    return placed.select("center", "doc_id", "text", "spread").mapInArrow(compare, "doc_id long, center long")


def connecting_pairs(groups: np.ndarray, sets: list[tuple[np.ndarray, np.ndarray]], n_first: int, min_similarity: float) -> list[tuple[int, int]]:
    """Places of similar pairs that connect all of the `groups` that similar pairs of `sets` connect.

    The first `n_first` sets are compared with the others, or with each other if there are no others.
    """
    groups = groups.copy()
    ends = np.cumsum([len(hashes) for hashes, _ in sets])
    starts = np.append(0, ends[:-1])
    ids = np.unique(np.concatenate([hashes for hashes, _ in sets]), return_inverse=True)[1]
    weights = np.concatenate([weights for _, weights in sets]).astype(float)
    totals = np.add.reduceat(weights, starts)
    held, found = np.zeros(ids.max() + 1), []
    for one in range(n_first):
        after = n_first if n_first < len(sets) else one + 1
        if not (groups[after:] != groups[one]).any():
            continue
        mine, others = slice(starts[one], ends[one]), slice(starts[after], None)
        held[ids[mine]] = weights[mine]
        shared = np.add.reduceat(np.minimum(weights[others], held[ids[others]]), starts[after:] - starts[after])
        held[ids[mine]] = 0
        for other in np.flatnonzero(shared >= min_similarity * (totals[one] + totals[after:] - shared)) + after:
            if groups[other] != groups[one]:
                found.append((one, int(other)))
                groups[groups == groups[other]] = groups[one]
    return found


def compare_buckets(buckets: DataFrame, texts: DataFrame, n_texts: int, min_similarity: float) -> DataFrame:
    """Similar pairs (doc_id, center) that connect the roots of `buckets` (key, doc_id, root, n_shingles), from all pairs in a bucket."""
    digests = F.bit_xor(F.xxhash64("doc_id")).alias("one"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("two")
    groups = buckets.groupBy("key", "root").agg(F.sum("n_shingles").alias("size"), F.count("*").alias("n"), *digests)
    small = F.sum(F.when(F.col("size") <= BLOCK_SHINGLES, F.col("size")).otherwise(0)).alias("small")
    mixed = groups.groupBy("key").agg(small, F.count("*").alias("roots"), F.sum("n").alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two")).where("roots > 1")
    sizes = groups.select("key", "root", "size").join(mixed.dropDuplicates(["n", "one", "two"]).select("key", "small"), "key")
    own_block = F.xxhash64("root", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("size") / BLOCK_SHINGLES)))
    common_block = F.pmod(F.xxhash64("root"), F.ceil(F.col("small") / BLOCK_SHINGLES))
    block = F.when(F.col("size") > BLOCK_SHINGLES, own_block).otherwise(common_block).alias("block")
    placed = buckets.join(sizes, ["key", "root"]).select("key", "doc_id", "root", block)
    blocks = placed.groupBy("key", "block").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    others = blocks.select("key", F.col("block").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    meetings = blocks.join(others, "key").where("block <= other AND least(low, other_low) < greatest(high, other_high)")
    cells = meetings.select("key", F.struct("block", "other").alias("cell"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    rows = placed.join(cells, ["key", "block"]).join(texts, "doc_id")

    def compare(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def pairs(rows: list) -> pa.RecordBatch:
            ids, roots, blocks, sets = zip(*rows, strict=True)
            found = connecting_pairs(np.array(roots), sets, blocks.count(blocks[0]), min_similarity)
            return pa.RecordBatch.from_arrays([pa.array([ids[pair[i]] for pair in found], pa.int64()) for i in (0, 1)], names=["doc_id", "center"])

        current, waiting = None, []
        for batch in batches:
            for cell, block, doc_id, root, text, spread in zip(*(batch.column(i) for i in range(6)), strict=True):
                if cell.as_py() != current:
                    if waiting:
                        yield pairs(waiting)
                    current, waiting = cell.as_py(), []
                hashes, counts = shingles(text.as_py().encode())
                waiting.append((doc_id.as_py(), root.as_py(), block.as_py(), (hashes, weigh(counts, spread.values.to_numpy(), n_texts))))
        if waiting:
            yield pairs(waiting)

    together = rows.select(F.struct("key", "cell").alias("cell"), "block", "doc_id", "root", "text", "spread").repartition("cell").sortWithinPartitions("cell", "block")
    return together.mapInArrow(compare, "doc_id long, center long")


class Steps:
    """Writes intermediate tables to a folder of this run, so that a lost executor repeats one step at most."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.count = spark, folder, 0

    def keep(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def connect(links: DataFrame, steps: Steps) -> DataFrame:
    """a and root, the smallest key that `links` (a, b) connect it with, for every key in them.

    Every round takes the smallest root among a key's neighbours, then that root's own root.
    """
    edges = steps.keep(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = steps.keep(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("root")))
    while True:
        near = edges.join(roots.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(near, "a").select("a", F.col("root").alias("old"), F.least("root", "near").alias("via"))
        jump = roots.select(F.col("a").alias("via"), F.col("root").alias("beyond"))
        moved = steps.keep(lower.join(jump, "via", "left").select("a", "old", F.least("via", "beyond").alias("root")))
        roots = moved.select("a", "root")
        if moved.where("root < old").isEmpty():
            return roots


def join_roots(roots: DataFrame, pairs: DataFrame, steps: Steps) -> DataFrame:
    """`roots` (a, root) after the groups that `pairs` (doc_id, center) connect have become one."""
    links = steps.keep(pairs)
    if links.isEmpty():
        return roots
    of = [roots.select(F.col("a").alias(name), F.col("root").alias(x)) for name, x in (("doc_id", "a"), ("center", "b"))]
    joined = connect(links.join(of[0], "doc_id").join(of[1], "center").where("a != b"), steps).select(F.col("a").alias("root"), F.col("root").alias("lower"))
    return steps.keep(roots.join(joined, "root", "left").select("a", F.coalesce("lower", "root").alias("root")))


def near_duplicate_groups(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """doc_id, group_id and kept for every row of `docs` (doc_id, text).

    Documents in a group are connected by equal texts or by similarities of at least
    `min_similarity`; group_id is the smallest doc_id in it, and that document is the one
    to keep.  A null text counts as empty; texts without words are near only to equal
    ones.  Other columns are ignored, and repeated rows stay.
    """
    spark = docs.sparkSession
    steps = Steps(spark, run_folder(spark, "near-duplicates"))
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    chunks = steps.keep(pack_texts(docs))
    n_texts = chunks.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0))).first()[0]
    sampled = steps.keep(sample_bands(chunks, n_texts))
    first = sampled.groupBy("digest").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys"))
    members = first.select(F.col("first").alias("doc_id"), "n_shingles", F.explode("keys").alias("key"))
    shared = members.groupBy("key").agg(F.min("doc_id").alias("center"), F.count("*").alias("size")).where("size > 1").drop("size")
    buckets = steps.keep(members.join(shared, "key"))
    spreads = sampled.select("doc_id", "digest", "spread").join(buckets.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])
    whole = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    texts = steps.keep(whole.join(spreads, ["doc_id", "digest"]).dropDuplicates(["doc_id"]).select("doc_id", "text", "spread"))
    roots = buckets.select(F.col("doc_id").alias("a"), F.col("doc_id").alias("root")).distinct()
    to_center = buckets.where("doc_id != center").groupBy("doc_id", "center").agg(F.count("*").alias("n"))
    pairs = steps.keep(to_center.groupBy("doc_id").agg(F.max_by("center", F.struct("n", -F.col("center"))).alias("center")))
    roots = join_roots(roots, verify(pairs, texts, n_texts, min_similarity), steps)
    rooted = buckets.join(roots.withColumnRenamed("a", "doc_id"), "doc_id")
    roots = join_roots(roots, compare_buckets(rooted, texts, n_texts, min_similarity), steps)
    group = first.select("digest", "first").join(roots.withColumnRenamed("a", "first"), "first", "left").select("digest", F.coalesce("root", "first").alias("group_id"))
    return sampled.select("doc_id", "digest").join(group, "digest").select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))
