"""Claim model jobs: features, training, scoring, evaluation."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.models.claims import (
    claim_features,
    coefficient_table,
    evaluate,
    fit_logistic,
    load_model,
    promote_better,
    save_model,
    score,
)
from loadwright.operators.dedup import dedup_keep_first
from loadwright.operators.joins import anti_join_new_rows
from loadwright.plans.common import CLAIMS_SOURCE, CLAIMS_WAREHOUSE, EXPORT_LINES, read
from loadwright.plans.exports import clean_exports
from loadwright.session import run_folder


def claims_model_features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per claim id: split, label and the 17-value feature vector."""
    return claim_features(read(spark, folder, CLAIMS_SOURCE))


def _fit_on_train(features: DataFrame):
    return fit_logistic(features.where(F.col("split") == "train"))


def train_claim_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fit the classifier on the train part, save it, and return its coefficients."""
    model = _fit_on_train(claims_model_features(spark, folder))
    save_model(model, model_path or run_folder(spark, "claim-model"))
    return coefficient_table(spark, model)


def score_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Every modelled claim id with raw score, probability and predicted class."""
    features = claims_model_features(spark, folder)
    return score(_fit_on_train(features), features)


def score_claims_with_saved_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score every modelled claim id with a saved model.

    The model at ``model_path`` is only read.  Without a path, one is fitted and saved first.
    """
    features = claims_model_features(spark, folder)
    path = model_path or save_model(_fit_on_train(features), run_folder(spark, "claim-model"))
    return score(load_model(path), features)


def score_new_claims_with_existing_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the claim ids that the warehouse copy lacks with a model saved earlier.

    The model at ``model_path`` is only read.  Without a path, one is first fitted on
    the claims in the warehouse copy and saved.
    """
    loaded = read(spark, folder, CLAIMS_WAREHOUSE)
    path = model_path or save_model(fit_logistic(claim_features(loaded, with_split=False)), run_folder(spark, "claim-model"))
    new = anti_join_new_rows(read(spark, folder, CLAIMS_SOURCE), loaded, ["id"])
    return score(load_model(path), claim_features(new, with_split=False))


def claim_model_retrain_and_promote(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Refit the classifier on the current source and keep it if it beats the saved one on held-out claims.

    `model_path` holds the saved model, and afterwards the better of the two.  Without a
    path, the earlier job comes first: it fits a model on the warehouse copy and saves it.
    """
    if model_path is None:
        earlier = _fit_on_train(claim_features(read(spark, folder, CLAIMS_WAREHOUSE)))
        model_path = save_model(earlier, run_folder(spark, "claim-model"))
    features = claims_model_features(spark, folder).persist()
    try:
        return promote_better(_fit_on_train(features), model_path, features.where("split = 'test'"))
    finally:
        features.unpersist()


def evaluate_claim_model(spark: SparkSession, folder: str) -> DataFrame:
    """Test-part size, positive rate, accuracy and ROC area of the fitted classifier."""
    features = claims_model_features(spark, folder)
    model = _fit_on_train(features)
    return evaluate(score(model, features.where(F.col("split") == "test")))


def fit_claim_rate_by_car_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each car type's fitted claim probability from a model on car-type indicators only.

    The alphabetically first type is the baseline (no indicator of its own);
    every other type, and a missing (NULL) type, gets a 0/1 indicator.  With one
    parameter per group the fitted probability is the group's claim rate.  The fit
    sees one weighted row per type and label.
    """
    first = dedup_keep_first(read(spark, folder, CLAIMS_SOURCE), ["id"], ["file_seq"]).select(
        "car_type", F.col("claim_flag").cast("int").alias("label")
    ).groupBy("car_type", "label").agg(F.count("*").alias("n"))
    indexer = StringIndexer(
        inputCol="car_type", outputCol="__type_index", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(first)
    # Index 0 is the baseline; the last index (one past the labels) holds NULL types.
    n_labels = len(indexer.labels)
    indicators = F.array(*[(F.col("__type_index") == F.lit(float(i))).cast("double") for i in range(1, n_labels + 1)])
    rows = indexer.transform(first).select("car_type", "label", "n", indicators.alias("features"))
    scored = score(fit_logistic(rows, weight_col="n"), rows)
    return scored.groupBy("car_type").agg(F.avg("probability").alias("probability"))


def score_export_claims(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the cleaned partner-export claims with the saved claim classifier.

    ``model_path`` names a model saved by :func:`train_claim_model`; without it
    the model is fitted on the claim source and saved first.
    """
    path = model_path
    if path is None:
        path = save_model(_fit_on_train(claims_model_features(spark, folder)), run_folder(spark, "claim-model"))
    cleaned = clean_exports(read(spark, folder, EXPORT_LINES)).where(F.col("ID").isNotNull())
    lowered = cleaned.toDF(*[c.lower() for c in cleaned.columns])
    rows = claim_features(lowered, key="id", order_col=None, with_split=False)
    scored = score(load_model(path), rows)
    return scored.select(
        F.col("id").alias("ID"), "label", "raw_prediction", "probability", "prediction"
    )
