"""Claim features and a logistic-regression classifier.

Features are built with built-in expressions; fitting and scoring are Spark
ML's distributed L-BFGS and model transform.  Only the fitted coefficients
(one number per feature) ever reach the driver.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.hashing import keyed_split_label
from loadwright.functions.money import money_to_long
from loadwright.operators.dedup import dedup_keep_first
from loadwright.session import unique_suffix
from loadwright.storage import exists, matching, move

#: Follows a saved model's path in that of a complete one that is about to replace it; the time comes next.
COMPLETE_MODEL = "__replacement_"
# Numeric claim columns used as they are, in model order.
NUMERIC_FEATURES = (
    "kids_driving",
    "age",
    "years_on_job",
    "travel_time",
    "time_in_force",
    "claim_freq",
    "mvr_points",
    "car_age",
)
# Money text columns, turned into whole dollars.
MONEY_FEATURES = ("income", "home_value", "bluebook", "old_claim")
# 0/1 indicators: (feature name, column, test on the trimmed lower-case text).
INDICATOR_FEATURES = (
    ("car_use_commercial", "car_use", "equals", "commercial"),
    ("revoked_yes", "revoked", "equals", "yes"),
    ("urbanicity_highly_urban", "urbanicity", "starts", "highly urban"),
    ("red_car_yes", "red_car", "equals", "yes"),
    ("marital_yes", "marital", "equals", "yes"),
)
FEATURE_NAMES = NUMERIC_FEATURES + MONEY_FEATURES + tuple(f[0] for f in INDICATOR_FEATURES)


def _indicator(col: str, test: str, text: str) -> Column:
    t = F.lower(F.trim(F.col(col)))
    hit = t.startswith(text) if test == "starts" else t == F.lit(text)
    return F.when(hit, F.lit(1.0)).otherwise(F.lit(0.0))


def feature_vector() -> Column:
    """The 17 features, in order, as ``array<double>``; NULL entries stay NULL."""
    parts = [F.col(c).cast("double") for c in NUMERIC_FEATURES]
    parts += [money_to_long(c).cast("double") for c in MONEY_FEATURES]
    parts += [_indicator(col, test, text) for _, col, test, text in INDICATOR_FEATURES]
    return F.array(*parts)


def claim_features(
    claims: DataFrame,
    key: str = "id",
    order_col: str | None = "file_seq",
    label_col: str = "claim_flag",
    seed: int = 42,
    with_split: bool = True,
) -> DataFrame:
    """One row per claim key: ``key``, ``split``, ``label``, ``features``.

    The row kept per key is the first by ``order_col`` (skip the dedup with
    ``order_col=None`` when keys are already unique).  Keys whose row has any
    NULL feature are left out.
    """
    rows = dedup_keep_first(claims, [key], [order_col]) if order_col else claims
    built = rows.select(
        F.col(key).alias(key),
        F.col(label_col).cast("int").alias("label"),
        feature_vector().alias("features"),
    ).where(F.forall("features", lambda x: x.isNotNull()))
    if with_split:
        built = built.withColumn("split", keyed_split_label(key, seed=seed))
        return built.select(key, "split", "label", "features")
    return built


def fit_logistic(
    train: DataFrame,
    features_col: str = "features",
    label_col: str = "label",
    max_iter: int = 10,
    weight_col: str | None = None,
) -> LogisticRegressionModel:
    """Unregularised logistic regression with an intercept, standardised while fitting.

    A row counts as often as ``weight_col`` says, once without it.
    Coefficients come back on the original feature scale.  The prepared rows
    are persisted for the duration of the (eager) fit, so the features are
    computed once even though fitting reads them several times.
    """
    data = train.select(
        array_to_vector(F.col(features_col)).alias("features"), F.col(label_col).cast("double").alias("label"),
        (F.col(weight_col) if weight_col else F.lit(1)).cast("double").alias("weight"),
    )
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol="weight",
        maxIter=max_iter,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=True,
        threshold=0.5,
        family="binomial",
    )
    data = data.persist()
    try:
        return lr.fit(data)
    finally:
        data.unpersist()


def coefficient_table(
    spark: SparkSession, model: LogisticRegressionModel, names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """One row per term: ``intercept`` first, then each feature in order."""
    coef = model.coefficients.toArray().tolist()
    rows = [("intercept", float(model.intercept))] + [(n, float(v)) for n, v in zip(names, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def score(model: LogisticRegressionModel, df: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``raw_prediction`` (the margin), ``probability`` of class 1 and ``prediction``."""
    withvec = df.withColumn("__features", array_to_vector(F.col(features_col)))
    m = model.copy()
    m.setFeaturesCol("__features").setRawPredictionCol("__raw").setProbabilityCol("__prob").setPredictionCol(
        "__pred"
    )
    scored = m.transform(withvec)
    return scored.select(
        *[c for c in df.columns if c != features_col],
        vector_to_array("__raw").getItem(1).alias("raw_prediction"),
        vector_to_array("__prob").getItem(1).alias("probability"),
        F.col("__pred").alias("prediction"),
    )


def save_model(model: LogisticRegressionModel, path: str) -> str:
    """Save the model with its parameters and metadata; returns ``path``."""
    model.write().overwrite().save(path)
    return path


def replace_model(model: LogisticRegressionModel, path: str) -> str | None:
    """Put `model` in the place of the one saved at `path`; returns where the old one stays, for a way back.

    The new model is saved beside the old one and takes its place only when it is complete.
    Whenever a run stops, :func:`load_model` finds a complete model: the old one until then,
    the new one from then on.
    """
    spark = SparkSession.active()
    version = f"{time.time_ns():020d}_{unique_suffix()}"
    model.write().save(f"{path}__partial_{version}")
    complete = f"{path}{COMPLETE_MODEL}{version}"
    move(spark, f"{path}__partial_{version}", complete)
    previous = f"{path}__previous_{version}" if exists(spark, path) else None
    if previous:
        move(spark, path, previous)
    move(spark, complete, path)
    return previous


def load_model(path: str) -> LogisticRegressionModel:
    """The model saved at `path`, or a complete one on its way there."""
    spark = SparkSession.active()
    waiting = [] if exists(spark, path) else matching(spark, f"{path}{COMPLETE_MODEL}*")
    return LogisticRegressionModel.load(waiting[-1] if waiting else path)


def auc(scored: DataFrame, label_col: str = "label", score_col: str = "probability") -> float:
    """Exact area under the ROC curve (tied scores averaged), computed distributed."""
    data = scored.where(F.col(label_col).isNotNull()).select(
        F.col(score_col).cast("double").alias("s"), F.col(label_col).cast("double").alias("l")
    )
    ev = BinaryClassificationEvaluator(rawPredictionCol="s", labelCol="l", metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(data))


def evaluate(scored: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows ``metric``/``value``: n_test, positive_rate, accuracy and auc over ``scored``."""
    spark = scored.sparkSession
    stats = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col(label_col).cast("double")).alias("rate"),
        F.avg((F.col("prediction") == F.col(label_col).cast("double")).cast("double")).alias("acc"),
    ).first()
    area = auc(scored, label_col) if stats["n"] else None
    rows = [
        ("n_test", float(stats["n"])),
        ("positive_rate", stats["rate"]),
        ("accuracy", stats["acc"]),
        ("auc", area),
    ]
    return spark.createDataFrame(rows, "metric string, value double")


def promote_better(candidate: LogisticRegressionModel, path: str, test: DataFrame) -> DataFrame:
    """Compare `candidate` with the model saved at `path` on the same rows and leave the better one there.

    Returns a row per model (`saved`, `retrained`): n_test, auc and whether it is the one
    promoted.  The saved model stays if both are equally good, or if `test` lacks one of
    the classes, so that neither has an area under its curve.
    """
    spark = test.sparkSession
    labels = {row["label"]: row["count"] for row in test.where("label IS NOT NULL").groupBy("label").count().collect()}
    models = {"saved": load_model(path), "retrained": candidate}
    areas = {name: auc(score(model, test)) if len(labels) > 1 else None for name, model in models.items()}
    promoted = "retrained" if len(labels) > 1 and areas["retrained"] > areas["saved"] else "saved"
    if promoted == "retrained":
        replace_model(candidate, path)
    rows = [(name, sum(labels.values()), area, name == promoted) for name, area in areas.items()]
    return spark.createDataFrame(rows, "model string, n_test long, auc double, promoted boolean")
