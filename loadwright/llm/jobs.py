"""The operators applied to whole tables: each job takes a session and the folder that holds the tables.

Where an operator returns texts, ids or files, the job returns their lengths and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.html_content import extract_content
from loadwright.llm.language import fit_language_model, predict_language
from loadwright.llm.near_dedup import near_duplicate_groups
from loadwright.llm.packing import pack_documents
from loadwright.llm.perplexity import judge_by_perplexity
from loadwright.llm.pieces import encode_pieces
from loadwright.llm.quality_rules import apply_quality_rules, fit_quality_model
from loadwright.llm.suffix_tree import score_by_suffix_tree
from loadwright.llm.token_alignment import align_tokens
from loadwright.llm.token_store import read_token_store, write_token_store
from loadwright.llm.tokens import tokenizer_file
from loadwright.llm.url_filter import ALLOW, BLOCK, filter_urls
from loadwright.llm.whitening import whiten
from loadwright.session import run_folder, share_package

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    ("com/", ALLOW),
    ("example.com/en/", BLOCK),
    ("www.example.com/en/", ALLOW),
    ("net/es/", BLOCK),
    ("net/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the documents labelled good and not toxic."""
    return read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of at most 1024 ids; one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER))


def document_quality_by_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity by a model of the trusted ones, its language's limit, and whether it is kept."""
    return judge_by_perplexity(read_table(spark, folder, "documents"), trusted_documents(spark, folder))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a new token store and describe each as it is read back."""
    path = run_folder(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer_file(BYTE_TOKENIZER))
    n_tokens = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return read_token_store(spark, path).select("doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents, chosen by key, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = fit_language_model(docs.where("NOT held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and quality verdict of every document."""
    docs = read_table(spark, folder, "documents")
    return apply_quality_rules(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))


def judged_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to, as digests."""
    encoded = encode_pieces(read_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(F.try_element_at("span_ends", F.lit(-1)), F.lit(0)).cast("long").alias("bytes_covered"),
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_content(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def aligned_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, with corpus-wide counts of linked ids."""
    return align_tokens(read_table(spark, folder, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL))


def documents_scored_by_suffix_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document by a suffix tree; a fifth of them, chosen by key, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_by_suffix_tree(read_table(spark, folder, "documents").withColumn("held_out", held_out))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the table's main components; a deviation beyond the range of a long is null."""
    return whiten(read_table(spark, folder, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
