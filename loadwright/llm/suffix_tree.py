"""Scoring of texts by a probabilistic suffix tree over words.

A state of the tree is a context: the last few words.  A context becomes a state if the
words that follow it diverge from those that follow its shorter suffix, tested on the
training text itself: every occurrence is predicted from all others, and the summed
logarithm of the two probabilities' ratio has to exceed a threshold.  Contexts that
merely occurred, without foretelling anything, fail this test.  A word is then scored in
the longest state that ends the text before it, whose distribution is smoothed with those
of its suffixes.

The tree grows with the corpus and never lies on one machine: chunks of documents ask the
shards of `lookups` for the counts and test sums of their own n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.lookups import ANSWERS, KEY_BITS, REQUESTS, answer, answers_in_order, ask, distinct_keys, pack, shard_bits, text_chunks, unpack
from loadwright.llm.words import BASE, mix, word_hashes, word_spans
from loadwright.session import run_folder

#: Words in the longest contexts.
MAX_CONTEXT = 2
#: Occurrences in training text below which a context is no candidate.
MIN_OCCURRENCES = 4
#: How many occurrences the next shorter context's distribution counts for.
SMOOTHING = 2.0
#: Least divergence of a state: nats that it must gain over all its occurrences.
MIN_GAIN = 4.0
#: Gains are added up as whole numbers of this many parts of a nat, so that their order doesn't matter.
GAIN_PARTS = 1 << 16
#: Texts are split into words in runs of about this many bytes.
RUN_BYTES = 1_000_000
#: Hashes are cut to the size of a key.
DROPPED_BITS = np.uint64(64 - KEY_BITS)
END = np.uint64(0x5D1A7C3E9B24F)
CHUNKS = "chunk long, doc_ids array<long>, held_out array<boolean>, sizes array<long>, learned long, vocabulary binary, codes binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens (each text's lower-cased words, then one end), and the number of tokens of each text."""
    found, sizes, first, waiting = [], [], 0, 0
    for last, text in enumerate(texts, 1):
        waiting += len(text) + 1
        if waiting >= RUN_BYTES or last == len(texts):
            raw = np.frombuffer(b"\n".join([*texts[first:last], b""]), dtype=np.uint8)
            raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
            starts, ends = word_spans(raw)
            places = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts[first:last]]))
            found.append(np.insert(word_hashes(raw, starts, ends) >> DROPPED_BITS, places, END))
            sizes.append(np.diff(places, prepend=0) + 1)
            first, waiting = last, 0
    return np.concatenate(found), np.concatenate(sizes)


def token_probability(counts: np.ndarray, n_tokens: np.ndarray | int, n_distinct: int) -> np.ndarray:
    """Share of a token in training text, with half an occurrence added to each known token and to all unknown ones."""
    return (counts + 0.5) / (n_tokens + 0.5 * (n_distinct + 1))


class Chunk:
    """The tokens of some documents, with the keys and counts of the n-grams that they end."""

    def __init__(self, row: dict, longest: int):
        self.doc_ids, self.held_out = row["doc_ids"], row["held_out"]
        self.sizes = np.array(row["sizes"])
        tokens = unpack(row["vocabulary"]).view(np.uint64)[unpack(row["codes"])]
        #: 1 for tokens of training text.
        self.own = np.repeat(1 - np.array(self.held_out, dtype=np.int64), self.sizes)
        before = np.arange(len(tokens)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        #: By length of context: the places of tokens that have one, and each token's n-gram; single tokens have odd keys.
        self.places = [np.flatnonzero(before >= length) for length in range(longest + 1)]
        self.keys, grams = [(tokens | np.uint64(1)).astype(np.int64)], tokens
        for _ in range(longest):
            grams = mix(np.append(np.uint64(0), grams[:-1]) * np.uint64(BASE) + tokens)
            self.keys.append((grams >> DROPPED_BITS & ~np.uint64(1)).astype(np.int64))
        self.distinct, self.inverse = distinct_keys(np.concatenate([key[at] for key, at in zip(self.keys, self.places, strict=True)]))

    def amounts(self) -> np.ndarray:
        """How often each distinct n-gram occurs in the chunk's training text."""
        own = np.concatenate([self.own[at] for at in self.places])
        return np.bincount(self.inverse, weights=own, minlength=len(self.distinct)).astype(np.int64)

    def set_totals(self, totals: np.ndarray) -> None:
        """Take the corpus's count of each distinct n-gram."""
        self.counts, first = [], 0
        for at in self.places:
            count = np.zeros(len(self.own), dtype=np.int64)
            count[at] = totals[self.inverse[first : first + len(at)]]
            self.counts.append(count)
            first += len(at)

    def by_context(self, n_tokens: int, n_distinct: int, left_out: bool) -> Iterator[tuple]:
        """Probabilities of the tokens in ever longer contexts.

        First all places and the tokens' probabilities without context; then, for each
        length, the places that follow a candidate for a state, the probabilities there,
        those in the next shorter context, and the candidates' keys.  With `left_out`, a
        token of training text doesn't count towards its own probability.
        """
        own = self.own if left_out else np.zeros_like(self.own)
        p = token_probability(self.counts[0] - own, n_tokens - own, n_distinct)
        yield self.places[0], p, None, None
        p = p.copy()
        for length in range(1, len(self.places)):
            at = self.places[length]
            at = at[self.counts[length - 1][at - 1] >= MIN_OCCURRENCES]
            shorter = p[at]
            seen = self.counts[length - 1][at - 1] - own[at]
            p[at] = (self.counts[length][at] - own[at] + SMOOTHING * shorter) / (seen + SMOOTHING)
            yield at, p[at], shorter, self.keys[length - 1][at - 1]

    def gains(self, n_tokens: int, n_distinct: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct candidates for states, and what each gains over its suffix on the chunk's training text."""
        keys, gains = [np.zeros(0, dtype=np.int64)], [np.zeros(0)]
        for at, p, shorter, key in self.by_context(n_tokens, n_distinct, left_out=True):
            if key is not None:
                keys.append(key)
                gains.append(np.rint(np.log(p / shorter) * GAIN_PARTS) * self.own[at])
        found, place = distinct_keys(np.concatenate(keys))
        return found, np.bincount(place, weights=np.concatenate(gains), minlength=len(found)).astype(np.int64)

    def scores(self, n_tokens: int, n_distinct: int, is_state: np.ndarray) -> dict:
        """Each document's number of tokens and its log10 probabilities; `is_state` answers the keys of `gains`."""
        steps = list(self.by_context(n_tokens, n_distinct, left_out=False))
        base = steps[0][1]
        best = base.copy()
        _, place = distinct_keys(np.concatenate([np.zeros(0, dtype=np.int64), *(key for *_, key in steps[1:])]))
        first = 0
        for at, p, *_ in steps[1:]:
            found = is_state[place[first : first + len(at)]] == 1
            best[at[found]] = p[found]
            first += len(at)
        starts = np.cumsum(self.sizes) - self.sizes
        return {
            "doc_id": self.doc_ids,
            "held_out": self.held_out,
            "n_tokens": self.sizes,
            "n_known": np.add.reduceat((self.counts[0] > 0).astype(np.int64), starts),
            "base_score": np.add.reduceat(np.log10(base), starts),
            "score": np.add.reduceat(np.log10(best), starts),
        }


def pack_chunks(docs: DataFrame) -> DataFrame:
    """`docs` (doc_id, held_out, text) as chunks of token codes, the most frequent tokens first."""

    def pack_texts(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for chunk, (doc_ids, held_out, texts) in text_chunks(batches):
            tokens, sizes = tokenize(texts)
            found, place = distinct_keys(tokens.astype(np.int64))
            counts = np.bincount(place)
            order = np.argsort(-counts, kind="stable")
            codes = np.empty(len(order), dtype=np.int64)
            codes[order] = np.arange(len(order))
            learned = int(sizes[~np.array(held_out)].sum())
            row = [chunk, doc_ids, held_out, sizes, learned, pack(found[order]), pack(codes[place])]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True))], schema=schema)

    import pyarrow as pa

    schema = pa.schema({"chunk": pa.int64(), "doc_ids": pa.list_(pa.int64()), "held_out": pa.list_(pa.bool_()), "sizes": pa.list_(pa.int64()), "learned": pa.int64(), "vocabulary": pa.binary(), "codes": pa.binary()})
    return docs.select("doc_id", "held_out", F.col("text").cast("binary")).mapInArrow(pack_texts, CHUNKS)


def score_by_suffix_tree(docs: DataFrame, longest: int = MAX_CONTEXT) -> DataFrame:
    """Score `docs` (doc_id, held_out, text) by a tree learned from those that are not held out.

    Returns a row per document with the number of its tokens (n_tokens), of those known
    from training text (n_known), of all tokens there (train_tokens), and the log10
    probability of the text by single tokens (base_score) and by the tree (score).

    A null or empty text is one end token.  A null `held_out` counts as false.  Repeated
    rows are learned and scored as often as they occur.  Without any training text all
    tokens are unknown.  Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "suffix-tree")
    pack_chunks(docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))).write.parquet(f"{folder}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{folder}/chunks")
    size = chunks.agg(F.coalesce(F.sum("learned"), F.lit(0)).alias("learned"), F.coalesce(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0)).alias("n")).first()
    bits, n_tokens = shard_bits(size.n * (longest + 1)), size.learned

    def ask_counts(batches: Iterator) -> Iterator:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = Chunk(row, longest)
                yield ask(row["chunk"], chunk.distinct, chunk.amounts(), bits)

    def count_distinct(keys: np.ndarray, totals: np.ndarray) -> int:
        return int(np.count_nonzero(totals[keys & 1 == 1]))

    answer(chunks.mapInArrow(ask_counts, REQUESTS), tally=count_distinct).write.parquet(f"{folder}/counts")
    counts = spark.read.schema(ANSWERS).parquet(f"{folder}/counts")
    n_distinct = counts.agg(F.sum("tally")).first()[0] or 0

    def counted(table, answers) -> Chunk:
        chunk = Chunk(table.to_pylist()[0], longest)
        chunk.set_totals(answers_in_order(answers))
        return chunk

    def ask_gains(table, answers):
        import pyarrow as pa

        return pa.Table.from_batches([ask(table["chunk"][0].as_py(), *counted(table, answers).gains(n_tokens, n_distinct), bits)])

    def is_state(keys: np.ndarray, gains: np.ndarray) -> np.ndarray:
        return (gains > MIN_GAIN * GAIN_PARTS).astype(np.int64)

    asked = chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(ask_gains, REQUESTS)
    states = answer(asked, resolve=is_state).withColumn("shard", F.col("shard") - (1 << 20))

    def score(table, answers):
        import pyarrow as pa
        import pyarrow.compute as pc

        about_states = pc.less(answers["shard"], 0)
        chunk = counted(table, answers.filter(pc.invert(about_states)))
        return pa.table(chunk.scores(n_tokens, n_distinct, answers_in_order(answers.filter(about_states))))

    scored = chunks.groupBy("chunk").cogroup(counts.unionAll(states).groupBy("chunk")).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))
