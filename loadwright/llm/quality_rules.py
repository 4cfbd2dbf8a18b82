"""Quality rules: counts over the words of a text, and a learned verdict on its style.

The verdict comes from a logistic regression on hashed words and byte n-grams, fitted
on documents labelled good or bad.  Its scores are calibrated to probabilities on rows
that the fit did not see, so one fixed threshold serves every corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.llm.linear import bucket_counts, fit_linear, fit_scale, ngram_hashes, probability, unit_row
from loadwright.llm.samples import MAX_TRAINING_ROWS, labelled_features
from loadwright.llm.words import window_hashes, word_hashes, word_spans

BITS = 12
MIN_WORDS = 20
#: Most words, in hundredths, that may lie in repeated windows of eight words.
MAX_REPEATED_SHARE = 30
REPEAT_WINDOW = 8
MIN_PROBABILITY = 0.5
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class WordView:
    """A text's bytes with its words and their hashes."""

    def __init__(self, text: str | None):
        self.text = text or ""
        self.raw = np.frombuffer(self.text.encode("utf-8", "replace"), dtype=np.uint8)
        self.starts, self.ends = word_spans(self.raw)
        self.hashes = word_hashes(self.raw, self.starts, self.ends)

    def features(self) -> np.ndarray:
        counts = np.append(bucket_counts(self.hashes, BITS), bucket_counts(ngram_hashes(self.raw, 3), BITS))
        return unit_row(counts)

    def repeated_words(self) -> int:
        """Words inside windows of eight words that occur more than once in the text."""
        windows = window_hashes(self.hashes, REPEAT_WINDOW)
        ordered = np.sort(windows)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(twice):
            return 0
        at = np.flatnonzero(np.isin(windows, twice))
        edges = np.zeros(len(self.hashes) + 1, dtype=np.int64)
        edges[at] += 1
        edges[at + REPEAT_WINDOW] -= 1
        return int(np.count_nonzero(np.cumsum(edges)))

    def counts(self) -> tuple[int, int, int, int, int]:
        """Words, their characters, symbols, repeated lines and repeated words."""
        first_bytes = np.append(0, np.cumsum((self.raw & 0xC0) != 0x80))
        lines = [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]
        return (
            len(self.starts),
            int((first_bytes[self.ends] - first_bytes[self.starts]).sum()),
            int(np.count_nonzero(SYMBOLS[self.raw])),
            len(lines) - len(set(lines)),
            self.repeated_words(),
        )


class QualityModel:
    """Probability that a text is good, from labelled feature rows (label "1" is good)."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        held = np.arange(len(rows)) % 4 == 3
        self.weights = fit_linear(rows[~held], good[~held], "logistic")
        self.slope, self.intercept = fit_scale(rows[held] @ self.weights, good[held])

    def probability(self, row: np.ndarray) -> float:
        return float(probability(self.slope * (row @ self.weights) + self.intercept))


def text_row(text: str) -> np.ndarray:
    return WordView(text).features()


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel | None:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, quality 0 or 1); None unless both classes have at least 8 rows."""
    rows, found = labelled_features(docs, labels.select("doc_id", F.col("quality").alias("label")), text_row, max_rows)
    good = found == "1"
    return QualityModel(rows, good) if min(good.sum(), (~good).sum()) >= 8 else None


RESULT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


def apply_quality_rules(docs: DataFrame, model: QualityModel | None, min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """One row per row of `docs` (doc_id, text): its counts, whether a base rule failed, the probability of good text, and the verdict.

    A null text has no words and fails; without a model the base rules decide alone and
    quality is null.  Other columns are ignored.
    """

    def judge(batches: Iterator) -> Iterator:
        import pyarrow as pa

        names = [field.split()[0] for field in RESULT.split(", ")]
        for batch in batches:
            rows = []
            for text in batch.column(1):
                view = WordView(text.as_py())
                counts = view.counts()
                failed = counts[0] < MIN_WORDS or 100 * counts[4] > MAX_REPEATED_SHARE * counts[0]
                quality = model.probability(view.features()) if model else None
                rows.append((*counts, failed, not failed and (quality is None or quality >= min_probability), quality))
            columns = [list(x) for x in zip(*rows, strict=True)] if rows else [[]] * 8
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(judge, RESULT)
