"""Document fingerprints by consistent weighted sampling over words.

For every sample each word of a document draws, from its hash alone, two gamma-distributed
values and a uniform one.  They give the word a rank that depends on its weight (how often
it occurs), and the lowest rank is the document's sample.  Two documents share a sample
with a probability equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones.

All of it is column expressions; a document's words are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Hexadecimal digits that a sample takes up in a fingerprint.
DIGITS = 8


def _uniform(bits: Column, shift: int, size: int) -> Column:
    """A value strictly between 0 and 1 from `size` bits of a hash."""
    return (F.shiftrightunsigned(bits, shift).bitwiseAND((1 << size) - 1) + F.lit(0.5)) * F.lit(2.0**-size)


def _rank(term: Column, weight: Column, sample: int) -> Column:
    """The logarithm of a term's rank in one sample, which identifies the term and its quantised weight.

    The term's hash gives a gamma-distributed step, a uniform offset and a gamma-distributed scale.
    """
    first, second = F.xxhash64(term, F.lit(2 * sample)), F.xxhash64(term, F.lit(2 * sample + 1))
    step = -F.ln(_uniform(first, 0, 32) * _uniform(first, 32, 32))
    scale = -F.ln(_uniform(second, 0, 22) * _uniform(second, 22, 21))
    offset = _uniform(second, 43, 21)
    return F.ln(scale) - step * (F.floor(weight / step + offset) - offset + 1)


def _words(texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """A row per word with its hash as `__term`; texts without words have one with a null."""
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    spaced = F.replace(F.replace(plain, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    words = texts.select(*keys, F.explode(F.split(spaced, " ")).alias("__word"))
    return words.select(*keys, F.when(F.col("__word") != "", F.xxhash64("__word")).alias("__term"))


def _lowest_ranks(weights: DataFrame, keys: Sequence[str], samples: int) -> DataFrame:
    """Per `keys` the lowest rank of any word in every sample, in columns `__0`, `__1` and so on."""
    ranks = [F.when(F.col("__term").isNotNull(), _rank(F.col("__term"), F.col("__weight"), i)) for i in range(samples)]
    return weights.groupBy(*keys).agg(*(F.min(rank).alias(f"__{i}") for i, rank in enumerate(ranks)))


def _fingerprint(lowest: Sequence[Column]) -> Column:
    return F.concat(*(F.lpad(F.lower(F.hex(F.xxhash64(rank).bitwiseAND((1 << 4 * DIGITS) - 1))), DIGITS, "0") for rank in lowest))


def fingerprint_texts(texts: DataFrame, keys: Sequence[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """One row per distinct `keys` of `texts`, with the fingerprint of its whole text.

    Rows that share their keys count as one longer text.  A null text, and one without
    words, has the fingerprint of the empty text.  Other columns are ignored.  If `texts`
    is already partitioned by some of the keys, no row moves; otherwise partition it so
    first, or its words are shuffled instead of its texts.
    """
    weights = _words(texts, keys, text).groupBy(*keys, "__term").agg(F.ln(F.count("*")).alias("__weight"))
    prints = _fingerprint([F.col(f"__{i}") for i in range(samples)])
    return _lowest_ranks(weights, keys, samples).select(*keys, prints.alias("fingerprint"))


def fingerprint_versions(texts: DataFrame, keys: Sequence[str], versions: Mapping[str, str], samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of several versions of each text, equal to those of :func:`fingerprint_texts`.

    `versions` names the text column behind each new fingerprint column.  A word that occurs equally
    often in several versions is ranked once for all of them, so slightly edited texts cost little
    more than one text.  Keys, nulls and partitioning are as there.
    """
    each = F.posexplode(F.array(*(F.col(text).cast("string") for text in versions.values()))).alias("__version", "__text")
    words = _words(texts.select(*keys, each), [*keys, "__version"], "__text")
    counts = words.groupBy(*keys, "__version", "__term").agg(F.count("*").alias("__count"))
    holders = F.sum(F.pow(F.lit(2), F.col("__version"))).cast("int").alias("__holders")  # a bit for each version
    shared = counts.groupBy(*keys, "__term", "__count").agg(holders).withColumn("__weight", F.ln("__count"))
    lowest = _lowest_ranks(shared, [*keys, "__holders"], samples)
    aggregates = [
        F.min(F.when(F.getbit("__holders", F.lit(place)) == 1, F.col(f"__{i}"))).alias(f"__{place}_{i}")
        for place in range(len(versions))
        for i in range(samples)
    ]
    prints = [_fingerprint([F.col(f"__{place}_{i}") for i in range(samples)]).alias(name) for place, name in enumerate(versions)]
    return lowest.groupBy(*keys).agg(*aggregates).select(*keys, *prints)


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """The share of samples that two fingerprints have in common, from 0 to 1."""
    same = [(F.substring(one, DIGITS * i + 1, DIGITS) == F.substring(other, DIGITS * i + 1, DIGITS)).cast("int") for i in range(samples)]
    return sum(same[1:], same[0]) / F.lit(float(samples))
