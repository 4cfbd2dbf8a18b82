"""Quality by language model: interpolated modified Kneser-Ney over bytes, trained on trusted text.

The counts never come together on one machine.  Documents are packed into chunks, and
each chunk asks the shards of `lookups` for its distinct n-grams.  A shard holds all
n-grams whose last two context bytes are the same, so it knows the counts, contexts and
shorter forms of each from order 3 up, and answers with finished probabilities.  Orders 1
and 2 have 65,536 entries at most and go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.keys import sent_if_few
from loadwright.llm.lookups import REQUESTS, add_counts, answer, answers_in_order, ask, distinct_keys, give_back_memory, pack, shard_bits, text_chunks, total_amounts, unpack
from loadwright.session import run_folder, unique_suffix

#: Bytes in the longest n-grams: more than most words with their space, so that the order of words counts.
ORDER = 7
KEY_BITS = 8 * ORDER
#: Bytes of text in a chunk, beyond which a new one starts.  The larger a chunk, the fewer n-grams it asks for per byte.
CHUNK_BYTES = 32_000_000
#: Texts are counted and scored in runs of about this size, which bounds a task's memory.
RUN_BYTES = 500_000
#: N-grams of a shard that are worked on together, for the same reason; more if they have the same last context bytes.
KEYS_AT_ONCE = 250_000
#: The two bytes before an n-gram's last one lead its key, scrambled so that shards get like shares.
SCRAMBLE = 0x9E37
UNSCRAMBLE = pow(SCRAMBLE | 1, -1, 1 << 16)
#: Logarithms of probabilities are sent as whole numbers of this many parts of a nat.
PARTS = 1024
#: The limit of a language is this quantile of its trusted documents' perplexities, times a margin.
QUANTILE, MARGIN = 0.95, 1.3
#: Extra surprise, in nats over the whole text, that no text is judged by: a few bytes prove little.
FREE_NATS = 10
#: The model learns from trusted documents except one in this many, whose perplexities set the limits.
HELD_OUT_OF = 5
CHUNKS = "chunk long, doc_ids array<long>, langs array<string>, trusted array<boolean>, sizes array<long>, packed binary, keys binary, amounts binary, n_keys long"


def ngram_keys(texts: list[bytes]) -> np.ndarray:
    """One key per byte of each text: the bytes before it, the nearest first, and the byte; texts are padded with line breaks at the start."""
    padding = b"\n" * (ORDER - 1)
    codes = np.frombuffer(b"".join([part for text in texts for part in (padding, text)]), dtype=np.uint8).astype(np.int64)
    n = len(codes) - ORDER + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    nearest = codes[ORDER - 2 : ORDER - 2 + n] << 8 | codes[ORDER - 3 : ORDER - 3 + n]
    keys = nearest * (SCRAMBLE | 1) & 0xFFFF
    for i in range(ORDER - 4, -1, -1):
        keys = keys << 8 | codes[i : i + n]
    keys = keys << 8 | codes[ORDER - 1 :]
    sizes = np.array([len(text) for text in texts])
    ends = np.cumsum(sizes + ORDER - 1) - ORDER + 1
    inside = np.zeros(n + 1, dtype=np.int8)
    np.add.at(inside, ends - sizes, 1)
    np.add.at(inside, ends, -1)
    return keys[np.cumsum(inside[:-1]) > 0]


def shortened(keys: np.ndarray, order: int) -> np.ndarray:
    """The n-grams of `order`, 3 at least, that end those of the longest order."""
    return keys >> 8 * (ORDER - order + 1) << 8 | keys & 255


def in_runs(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """First and last place of runs of texts whose sizes together are bounded."""
    first = size = 0
    for last, added in enumerate(sizes, 1):
        size += added
        if size >= RUN_BYTES or last == len(sizes):
            yield first, last
            first, size = last, 0


def count_ngrams(texts: list[bytes], trusted: list[bool | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts in ascending order, and how often trusted ones have each; takes the texts out of their list."""
    keys, amounts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for first, last in in_runs([len(text) for text in texts]):
        own = np.repeat(np.array([bool(x) for x in trusted[first:last]], dtype=np.int64), [len(text) for text in texts[first:last]])
        found, place = distinct_keys(ngram_keys(texts[first:last]))
        counts = np.bincount(place, weights=own, minlength=len(found)).astype(np.int64)
        texts[first:last] = [b""] * (last - first)
        keys, amounts = add_counts(keys, amounts, found, counts)
    return keys, amounts


def pack_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of `docs` (doc_id, lang, trusted, text), with their distinct n-grams and how often trusted text has each."""

    def pack_chunk(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import zstandard

        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.bool_()), pa.list_(pa.int64()), *[pa.binary()] * 3, pa.int64()]
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        for chunk, columns in text_chunks(batches, CHUNK_BYTES):
            doc_ids, langs, trusted, texts = columns
            packed, sizes = zstandard.compress(b"".join(texts), 9), [len(text) for text in texts]
            keys, amounts = count_ngrams(texts, trusted)
            columns.clear()
            del texts  # the next chunk's texts come before this name is used again
            values = [chunk, doc_ids, langs, trusted, sizes, packed, pack(np.diff(keys, prepend=0)), pack(amounts), len(keys)]
            del keys, amounts, packed
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names=names)
            values.clear()
            give_back_memory()  # also after the last chunk: an idle worker needs none

    return docs.select("doc_id", "lang", "trusted", F.col("text").cast("binary")).mapInArrow(pack_chunk, CHUNKS)


def stored_chunks(chunks: DataFrame, path: str) -> DataFrame:
    """Write `chunks` to a new folder and read them back, laid out by chunk.

    So texts stay where they are when the answers to their chunk come; a shuffle would store them a second time.
    Only tables can have such a layout, so the folder is one until it is opened.
    """
    spark, name = chunks.sparkSession, f"chunks_{unique_suffix()}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks.write.format("parquet").option("path", path).bucketBy(buckets, "chunk").saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # its files stay, since they lie in a folder of their own
    return stored


def requests(chunks: DataFrame, bits: int, learned_only: bool = False) -> DataFrame:
    """What each chunk asks: all its n-grams, or those of trusted text."""

    def split(batches: Iterator) -> Iterator:
        give_back_memory()
        for batch in batches:
            for chunk, keys, amounts in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                keys, amounts = np.cumsum(unpack(keys)), unpack(amounts)
                if learned_only:
                    keys, amounts = keys[amounts > 0], amounts[amounts > 0]
                if len(keys):
                    yield ask(chunk, keys, amounts, bits, KEY_BITS)

    return chunks.select("chunk", "keys", "amounts").mapInArrow(split, REQUESTS)


def whole_contexts(keys: np.ndarray) -> Iterator[slice]:
    """Runs of ascending n-grams of bounded size; those whose last two context bytes are the same stay together."""
    first = 0
    while first < len(keys):
        context = int(keys[min(first + KEYS_AT_ONCE, len(keys)) - 1]) >> KEY_BITS - 16
        last = int(np.searchsorted(keys, (context + 1) << KEY_BITS - 16))
        yield slice(first, last)
        first = last


def by_order(keys: np.ndarray, totals: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For orders from 3: the n-grams seen in trusted text and their counts.

    Below the longest order an n-gram counts once for each different byte before it.
    """
    grams = {ORDER: (keys[totals > 0], totals[totals > 0])}
    for order in range(ORDER - 1, 2, -1):
        longer = grams[order + 1][0]
        found, place = distinct_keys(longer >> 16 << 8 | longer & 255)
        grams[order] = found, np.bincount(place, minlength=len(found))
    return grams


def discounts(seen: dict[int, int]) -> np.ndarray:
    """What to take off counts of 1, 2 and more, from how many n-grams have the counts 1 to 4."""
    n = [seen.get(i, 0) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return np.array([0.0, *(min(max(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0.1), i + 0.9) if n[i] else 0.5 for i in range(3))])


class Model:
    """Discounts of all orders, and the probabilities of each byte after each other byte."""

    def __init__(self, requests: DataFrame):
        def tally(table):
            import pyarrow as pa

            keys, totals = total_amounts(table)
            rows = []
            for own in whole_contexts(keys):
                for order, (grams, counts) in by_order(keys[own], totals[own]).items():
                    seen = np.bincount(counts[counts < 5], minlength=5)
                    rows += [(order, i, int(seen[i])) for i in range(1, 5)]
                pairs = ((grams >> 8) * UNSCRAMBLE & 0xFFFF) >> 8 << 8 | grams & 255  # of the last order, 3
                rows += [(2, int(pair), int(n)) for pair, n in zip(*np.unique(pairs, return_counts=True), strict=True)]
            return pa.table([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=["gram_order", "gram", "n"])

        rows = requests.groupBy("shard").applyInArrow(tally, "gram_order long, gram long, n long").groupBy("gram_order", "gram").agg(F.sum("n").alias("n")).collect()
        self.discounts = {order: discounts({row.gram: row.n for row in rows if row.gram_order == order}) for order in range(3, ORDER + 1)}
        pairs = np.zeros((256, 256), dtype=np.int64)
        for row in rows:
            if row.gram_order == 2:
                pairs[row.gram >> 8, row.gram & 255] = row.n
        self.empty = not pairs.any()
        p = np.full(256, 1 / 256)
        for counts in ((pairs > 0).sum(axis=0)[None], pairs):
            off = discounts(dict(enumerate(np.bincount(np.minimum(counts, 5).ravel(), minlength=6).tolist())))[np.minimum(counts, 3)]
            total = counts.sum(axis=1, keepdims=True)
            p = np.where(total > 0, (counts - off + off.sum(axis=1, keepdims=True) * p) / np.maximum(total, 1), p)
        self.pairs = p

    def surprise(self, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """Negative logarithms of the probabilities of a shard's n-grams, in parts of a nat."""
        return np.concatenate([self._surprise(keys[own], totals[own]) for own in whole_contexts(keys)])

    def _surprise(self, keys: np.ndarray, totals: np.ndarray) -> np.ndarray:
        nearest = (keys >> KEY_BITS - 16) * UNSCRAMBLE & 0xFFFF
        p = self.pairs[nearest >> 8, keys & 255]
        for order, (grams, counts) in sorted(by_order(keys, totals).items()):
            if len(grams):
                off = self.discounts[order][np.minimum(counts, 3)]
                starts = np.flatnonzero(np.append(True, np.diff(grams >> 8) != 0))
                contexts, total, freed = (grams >> 8)[starts], np.add.reduceat(counts, starts), np.add.reduceat(off, starts)
                wanted = shortened(keys, order)
                gram, context = (np.minimum(np.searchsorted(x, y), len(x) - 1) for x, y in ((grams, wanted), (contexts, wanted >> 8)))
                own = np.where(grams[gram] == wanted, counts[gram] - off[gram], 0)
                p = np.where(contexts[context] == wanted >> 8, (own + freed[context] * p) / total[context], p)
        return np.rint(-np.log(p) * PARTS).astype(np.int64)


def document_perplexity(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, trusted, n_bytes and perplexity per byte of each row of `docs`, by a model of the documents whose doc_id is in `trusted`.

    `trusted` is true for documents that the model learned from, false for those held out
    of learning, and null for all others.

    Empty and null texts have a null perplexity, and so has every text if no trusted
    document has text.  Repeated rows stay; other columns are ignored.
    """
    spark = docs.sparkSession
    keys = trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("trusted", F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT_OF)) != 0)
    marked = docs.select("doc_id", F.col("lang").cast("string"), F.col("text").cast("string")).join(sent_if_few(keys), "doc_id", "left")
    chunks = stored_chunks(pack_chunks(marked), run_folder(spark, "perplexity"))
    bits = shard_bits(chunks.agg(F.coalesce(F.sum("n_keys"), F.lit(0))).first()[0])
    model = Model(requests(chunks, bits, learned_only=True))
    answers = answer(requests(chunks, bits), resolve=model.surprise)
    no_model = model.empty

    def score(table, answers):
        import pyarrow as pa
        import zstandard

        row = table.to_pylist()[0]
        text, ends = memoryview(zstandard.decompress(row.pop("packed"))), np.append(0, np.cumsum(row["sizes"], dtype=np.int64)).tolist()
        keys, surprise, found = np.cumsum(unpack(row.pop("keys"))), answers_in_order(answers), []
        for first, last in in_runs(row["sizes"]):
            own, place = distinct_keys(ngram_keys([text[a:b] for a, b in pairwise(ends[first : last + 1])]))
            before = np.append(0, np.cumsum(surprise[np.searchsorted(keys, own)][place]))
            stops = np.cumsum(row["sizes"][first:last])
            found += (before[stops] - before[stops - row["sizes"][first:last]]).tolist()
        perplexity = [float(np.exp(total / PARTS / size)) if size and not no_model else None for total, size in zip(found, row["sizes"], strict=True)]
        kinds = pa.int64(), pa.string(), pa.bool_(), pa.int64(), pa.float64()
        columns = row["doc_ids"], row["langs"], row["trusted"], row["sizes"], perplexity
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names=["doc_id", "lang", "trusted", "n_bytes", "perplexity"])

    packed = chunks.select("chunk", "doc_ids", "langs", "trusted", "sizes", "packed", "keys")
    return packed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, "doc_id long, lang string, trusted boolean, n_bytes long, perplexity double")


def judge_by_perplexity(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Add `kept` to each document's perplexity: whether it is within the limit of its language.

    Limits come from trusted documents that the model did not learn from, or from all
    trusted documents where none was held out.
    A language without such documents, and a null one, takes the limit of all.  A
    document without text is not kept.  Without any trusted text every document with text
    is kept.
    """
    folder = run_folder(docs.sparkSession, "perplexity")
    document_perplexity(docs, trusted).write.parquet(folder)
    scored = docs.sparkSession.read.parquet(folder)
    bound = F.percentile_approx("perplexity", quantile, 10_000)
    good = scored.where("NOT trusted")
    languages = good.where("lang IS NOT NULL").groupBy("lang").agg(bound.alias("of_language"))
    joined = scored.join(F.broadcast(languages), "lang", "left").crossJoin(F.broadcast(scored.where("trusted IS NOT NULL").agg(F.coalesce(F.percentile_approx(F.when(~F.col("trusted"), F.col("perplexity")), quantile, 10_000), bound).alias("of_all"))))
    limit = F.coalesce(F.coalesce("of_language", "of_all") * margin * F.exp(F.lit(FREE_NATS) / F.greatest("n_bytes", F.lit(1))), F.lit(float("inf")))
    return joined.select("doc_id", "lang", "perplexity", limit.alias("limit"), F.coalesce(F.col("perplexity") <= limit, F.lit(False)).alias("kept"))
