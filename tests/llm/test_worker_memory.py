import os
import time
import tracemalloc
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from loadwright.llm import perplexity
from loadwright.llm.language import predict_language
from loadwright.llm.lookups import add_counts, distinct_keys, give_back_memory
from loadwright.llm.samples import labelled_features
from loadwright.llm.tokens import load_tokenizer, tokenizer_file


def test_predicting_languages_frees_tokenizers_of_earlier_steps(spark, scratch):
    file = tokenizer_file("byte_bpe_50k.json")

    @F.pandas_udf("string")
    def tokenized(texts):
        load_tokenizer(file)
        Path(scratch, str(os.getpid())).touch()
        return texts

    def held(batches):
        import pyarrow as pa

        for _ in batches:
            time.sleep(0.3)  # so that every idle worker gets a task
            yield pa.RecordBatch.from_pydict({"pid": [os.getpid()], "n": [load_tokenizer.cache_info().currsize]})

    predict_language(spark.range(1).coalesce(1).select(F.lit("text").alias("text")), None, tokenized("text")).collect()
    workers = {row.pid: row.n for row in spark.range(0, 16, 1, 16).mapInArrow(held, "pid long, n long").collect()}
    assert [workers[int(path.name)] for path in Path(scratch).iterdir()] == [0]


def test_learning_languages_frees_tokenizers_of_earlier_steps(spark):
    file = tokenizer_file("byte_bpe_50k.json")

    def load(batches):
        for batch in batches:
            load_tokenizer(file)
            time.sleep(0.3)  # so that every idle worker gets a task
            yield batch

    spark.range(0, 16, 1, 16).mapInArrow(load, "id long").collect()
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), F.lit("en").alias("label"))
    held, _ = labelled_features(docs, docs, lambda text: np.array([load_tokenizer.cache_info().currsize]))
    assert held.tolist() == [[0]]


def test_idle_workers_keep_no_large_blocks(spark):
    def resident():
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    def use(batches):
        import pyarrow as pa

        give_back_memory()
        for _ in batches:
            for size in (30_000_000, 20_000_000):  # C libraries keep blocks up to the largest one freed so far
                del [np.ones(size, dtype=np.int8)][:]
            before = resident()
            blocks = [np.ones(20_000_000, dtype=np.int8) for _ in range(5)]
            last = np.ones(1000, dtype=np.int8)  # lies behind them and would hold them
            del blocks
            yield pa.RecordBatch.from_pydict({"kept": [resident() - before + 0 * len(last)]})

    assert spark.range(1).coalesce(1).mapInArrow(use, "kept long").first().kept < 10_000_000


def test_finding_distinct_keys_takes_few_copies_of_them():
    keys = np.arange(200_000, dtype=np.int64) * 7919 % 150_000 << 30
    tracemalloc.start()
    try:
        distinct_keys(keys)
        assert tracemalloc.get_traced_memory()[1] < 4.6 * keys.nbytes
    finally:
        tracemalloc.stop()


def test_ngram_probabilities_take_few_copies_of_the_ngrams(monkeypatch):
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << perplexity.KEY_BITS, 300_000))
    totals = rng.integers(0, 4, len(keys))
    model = perplexity.Model.__new__(perplexity.Model)
    model.pairs, model.discounts = np.full((256, 256), 1 / 256), {order: np.array([0, 0.5, 1, 1.5]) for order in range(3, 8)}
    together = model.surprise(keys, totals)
    monkeypatch.setattr(perplexity, "KEYS_AT_ONCE", 10_000, raising=False)
    tracemalloc.start()
    try:
        in_parts = model.surprise(keys, totals)
        assert tracemalloc.get_traced_memory()[1] < 4 * keys.nbytes
    finally:
        tracemalloc.stop()
    assert in_parts.tolist() == together.tolist()


def test_counts_of_more_keys_are_added_in_order():
    keys, amounts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for more, counts in (([3, 9], [1, 2]), ([1, 3, 4, 12], [5, 6, 0, 8]), ([], []), ([9, 12], [1, 1])):
        keys, amounts = add_counts(keys, amounts, np.array(more, dtype=np.int64), np.array(counts, dtype=np.int64))
    assert (keys.tolist(), amounts.tolist()) == ([1, 3, 4, 9, 12], [5, 7, 0, 3, 9])
