"""Language identification in two steps: the language family, then the language.

Both steps are one-versus-one linear support vector machines on hashed character
n-grams of the whole text.  Closely related languages are thus told apart by weights
that were fitted on just those two languages.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.llm.linear import bucket_counts, fit_linear, ngram_hashes, probability, unit_row
from loadwright.llm.lookups import drop_tokenizers
from loadwright.llm.samples import MAX_TRAINING_ROWS, labelled_features

UNKNOWN = "und"
BITS = 12
#: Languages by family; any other language counts as a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is fy af lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be bg mk sr hr bs sl cs sk pl",
    "baltic": "lt lv",
    "indo-aryan": "hi ur bn mr ne pa gu",
    "turkic": "tr az kk ky uz tk tt",
    "semitic": "ar he mt am",
    "uralic": "fi et hu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def text_row(text: str) -> np.ndarray:
    """Features of a whole text: hashed runs of one to three lower-case characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return unit_row(sum(bucket_counts(ngram_hashes(codes, size), BITS) for size in (1, 2, 3)))


class OneVersusOne:
    """A linear support vector machine for each pair of classes; the largest total margin wins."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        weights = []
        for a, b in self.pairs:
            both = np.isin(labels, [self.classes[a], self.classes[b]])
            weights.append(fit_linear(rows[both], labels[both] == self.classes[a], "hinge"))
        self.weights = np.array(weights)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The winning class, and how surely it beats its closest rival (over 0.5 unless tied)."""
        if not self.pairs:
            return self.classes[0], 1.0
        totals, closest = np.zeros(len(self.classes)), np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(self.pairs, self.weights @ row, strict=True):
            totals[a] += np.clip(margin, -1, 1)
            totals[b] -= np.clip(margin, -1, 1)
            closest[a], closest[b] = min(closest[a], margin), min(closest[b], -margin)
        best = int(np.argmax(totals))
        return self.classes[best], float(probability(4 * closest[best]))


class LanguageModel:
    """Families first, then the languages of the predicted family."""

    def __init__(self, rows: np.ndarray, languages: np.ndarray):
        families = np.array([FAMILY_OF.get(x, x) for x in languages.tolist()])
        self.families = OneVersusOne(rows, families)
        self.languages = {x: OneVersusOne(rows[families == x], languages[families == x]) for x in self.families.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        row = text_row(text)
        family, sure = self.families.predict(row)
        language, surer = self.languages[family].predict(row)
        return language, sure * surer


def fit_language_model(docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel | None:
    """Learn from `docs` (doc_id, text, lang), from `max_rows` rows at most; None if no row has a language and text."""
    labels = docs.where(F.length("text") > 0).select("doc_id", F.col("lang").alias("label"))
    rows, languages = labelled_features(docs, labels, text_row, max_rows)
    return LanguageModel(rows, languages) if len(languages) else None


def predict_language(docs: DataFrame, model: LanguageModel | None, text: str | Column = "text") -> DataFrame:
    """Add lang_pred and score (0 to 1) to every row of `docs`, read from the whole text alone.

    A null text, one without a letter, or any text where no language was learned gets
    `und` and 0.  Columns named lang_pred and score are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd

        drop_tokenizers()
        found = [model.predict(x) if model else (UNKNOWN, 0.0) for x in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("lang_pred", "score")]
    found = predict(F.col(text) if isinstance(text, str) else text)
    return docs.select(*kept, found.alias("__found")).select(*kept, "__found.lang_pred", "__found.score")
