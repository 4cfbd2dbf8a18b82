"""From raw documents to packed training windows.

Each stage takes (spark, docs, folder): the documents that its predecessor kept, and the
folder of tables, where it finds labels.  All stages but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.jobs import BYTE_TOKENIZER, trusted_documents
from loadwright.llm.keys import without
from loadwright.llm.language import UNKNOWN, fit_language_model, predict_language
from loadwright.llm.near_dedup import near_duplicate_groups
from loadwright.llm.packing import pack_documents
from loadwright.llm.perplexity import judge_by_perplexity
from loadwright.llm.tokens import tokenizer_file
from loadwright.session import run_folder, share_package

#: Least score at which a predicted language counts.
MIN_LANGUAGE_SCORE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set `lang` to the predicted language; documents without a clear one go."""
    share_package(spark)
    predicted = predict_language(docs, fit_language_model(docs))
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return predicted.where(clear).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too surprising."""
    share_package(spark)
    judged = judge_by_perplexity(docs, trusted_documents(spark, folder))
    return without(docs, judged.where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    share_package(spark)
    return without(docs, near_duplicate_groups(docs).where("NOT kept"))


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into windows of at most 1024 token ids."""
    share_package(spark)
    return pack_documents(docs, tokenizer_file(BYTE_TOKENIZER))


STAGES = [
    ("language", identify_language),
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each on its predecessor's written result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    output = run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
