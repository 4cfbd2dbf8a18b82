"""Logistic-regression claim model on Spark ML."""

from loadwright.models.claims import (
    FEATURE_NAMES,
    auc,
    claim_features,
    coefficient_table,
    evaluate,
    fit_logistic,
    load_model,
    promote_better,
    replace_model,
    save_model,
    score,
)

__all__ = [
    "FEATURE_NAMES",
    "auc",
    "claim_features",
    "coefficient_table",
    "evaluate",
    "fit_logistic",
    "load_model",
    "promote_better",
    "replace_model",
    "save_model",
    "score",
]
