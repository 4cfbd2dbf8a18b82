"""The claim model against an exact maximum-likelihood fit computed with numpy."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwright.models.claims import auc, fit_logistic, load_model, promote_better, replace_model, save_model, score
from loadwright.plans import model
from loadwright.storage import move


def exact_logistic(X, y, iters=50):
    X1 = np.hstack([np.ones((len(X), 1)), X])
    mu, sd = X1[:, 1:].mean(0), X1[:, 1:].std(0)
    sd[sd == 0] = 1
    Z = X1.copy()
    Z[:, 1:] = (X1[:, 1:] - mu) / sd
    w = np.zeros(Z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Z @ w))
        H = Z.T @ (Z * (p * (1 - p))[:, None]) + 1e-9 * np.eye(len(w))
        w += np.linalg.solve(H, Z.T @ (y - p))
    return lambda Xn: ((Xn - mu) / sd) @ w[1:] + w[0]




def auc_np(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s, l = scores[order], labels[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = l == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


@pytest.fixture(scope="module")
def features(spark, sf001):
    return model.claims_model_features(spark, sf001).cache()


def test_fit_close_to_exact_mle(spark, features):
    pdf = features.toPandas()
    X = np.array(pdf["features"].tolist())
    y = pdf["label"].to_numpy().astype(float)
    train = (pdf["split"] == "train").to_numpy()
    exact = exact_logistic(X[train], y[train])
    exact_auc = auc_np(exact(X[~train]), y[~train])
    fitted = fit_logistic(features.where(F.col("split") == "train"))
    scored = score(fitted, features.where(F.col("split") == "test"))
    ours = auc(scored)
    assert ours >= 0.65 and ours >= exact_auc - 0.01
    sp = scored.toPandas()
    assert abs(ours - auc_np(sp["probability"].to_numpy(), sp["label"].to_numpy())) < 1e-9
    assert np.allclose(sp["probability"], 1 / (1 + np.exp(-sp["raw_prediction"])))
    assert ((sp["probability"] > 0.5) == (sp["prediction"] == 1.0)).all()


def test_saved_model_scores_identically(spark, features, scratch):
    fitted = fit_logistic(features.where(F.col("split") == "train"))
    before = {r.id: r.raw_prediction for r in score(fitted, features).collect()}
    after = {r.id: r.raw_prediction for r in score(load_model(save_model(fitted, f"{scratch}/m")), features).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) <= 1e-9 * max(1.0, abs(before[k])) for k in before)


def test_scoring_with_a_given_model_only_reads_it(spark, features, scratch, sf001):
    path = save_model(fit_logistic(features.where(F.col("split") == "train")), f"{scratch}/given")
    files = {p: p.stat().st_mtime_ns for p in Path(path).rglob("*")}
    assert model.score_claims_with_saved_model(spark, sf001, path).count() == features.count()
    assert files == {p: p.stat().st_mtime_ns for p in Path(path).rglob("*")}


def test_only_ids_missing_from_the_warehouse_are_scored(spark, sf001):
    scored = model.score_new_claims_with_existing_model(spark, sf001)
    loaded = spark.read.parquet(f"{sf001}/claims_loaded.parquet").select("id")
    known = model.claims_model_features(spark, sf001).select("id").join(loaded, "id", "left_anti")
    assert scored.columns == ["id", "label", "raw_prediction", "probability", "prediction"]
    assert sorted(r.id for r in scored.select("id").collect()) == sorted(r.id for r in known.collect())


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_car_type_rates_equal_group_means(spark, data_root, folder_name):
    import os

    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip("table folder missing")
    got = {r.car_type: r.probability for r in model.fit_claim_rate_by_car_type(spark, folder).collect()}
    spark.read.parquet(f"{folder}/claim_records.parquet").createOrReplaceTempView("cr")
    means = {
        r.car_type: r.m
        for r in spark.sql(
            "SELECT car_type, avg(claim_flag) AS m FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_seq) rn FROM cr) WHERE rn = 1 GROUP BY car_type"
        ).collect()
    }
    assert got.keys() == means.keys()
    assert all(abs(got[k] - means[k]) <= 0.001 * means[k] for k in means)


def test_training_report_and_evaluation(spark, sf001):
    coef = model.train_claim_model(spark, sf001).collect()
    assert [r.term for r in coef][0] == "intercept" and len(coef) == 18
    metrics = {r.metric: r.value for r in model.evaluate_claim_model(spark, sf001).collect()}
    assert set(metrics) == {"n_test", "positive_rate", "accuracy", "auc"} and metrics["auc"] >= 0.65


def test_export_claims_scored_with_saved_model(spark, sf001):
    scored = model.score_export_claims(spark, sf001)
    assert scored.columns == ["ID", "label", "raw_prediction", "probability", "prediction"]
    assert scored.where("ID IS NULL").count() == 0
    assert auc(scored) >= 0.65


def labelled(spark, slope, n=400):
    """Made-up rows whose label depends on the one feature, more or less strongly."""
    feature = F.sin(F.col("id")).alias("x")
    rows = spark.range(n).select("id", feature)
    label = (F.col("x") * slope + F.cos(F.col("id") * 7) > 0).cast("int")
    return rows.select("id", label.alias("label"), F.array("x").alias("features"))


def test_better_model_is_promoted_and_the_old_one_kept_beside_it(spark, scratch):
    path = f"{scratch}/model"
    good, bad = fit_logistic(labelled(spark, 3.0)), fit_logistic(labelled(spark, -3.0))
    save_model(bad, path)
    test = labelled(spark, 3.0)
    found = {r.model: r for r in promote_better(good, path, test).collect()}
    assert found["retrained"].promoted and not found["saved"].promoted
    assert found["retrained"].auc > 0.8 > 0.2 > found["saved"].auc and found["saved"].n_test == 400
    assert load_model(path).coefficients == good.coefficients
    again = {r.model: r.promoted for r in promote_better(good, path, test).collect()}
    assert again == {"saved": True, "retrained": False}
    one_class = promote_better(bad, path, test.where("label = 1")).collect()
    assert [(r.auc, r.promoted) for r in one_class] == [(None, True), (None, False)]


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_a_complete_model_can_be_loaded_wherever_a_replacement_stops(spark, scratch, monkeypatch, moves):
    path = f"{scratch}/model"
    old, new = fit_logistic(labelled(spark, -3.0)), fit_logistic(labelled(spark, 3.0))
    save_model(old, path)
    done = []

    def stopping(spark, source, target):
        if len(done) == moves:
            raise OSError("stopped")
        done.append(target)
        move(spark, source, target)

    monkeypatch.setattr("loadwright.models.claims.move", stopping)
    with pytest.raises(OSError, match="stopped"):
        replace_model(new, path)
    monkeypatch.undo()
    assert load_model(path).coefficients == (new if moves == 2 else old).coefficients
    replace_model(new, path)
    assert load_model(path).coefficients == new.coefficients
