import pytest
from pyspark.sql import functions as F

from basket_engine.operators import models as md
from basket_engine.operators import metrics as m
from basket_engine.plans import training as q
from basket_engine.plans.features import feature_table_build


def test_logreg_run_learns_and_repeats(spark, sf0001):
    a = q.train_logreg_run(spark, sf0001).first()
    assert a.model == "logreg" and a.topk == 10
    assert a.n_valid >= 1000 and a.roc_auc >= 0.75
    b = q.train_logreg_run(spark, sf0001).first()
    assert abs(a.roc_auc - b.roc_auc) <= 1e-10
    f = feature_table_build(spark, sf0001).count()
    assert a.n_train + a.n_valid == f


@pytest.mark.parametrize("query,name", [(q.train_boosted_run, "xgb"),
                                        (q.train_boosted_balanced_run, "lgbm")])
def test_boosted_runs_learn(spark, sf0001, query, name):
    r = query(spark, sf0001, preset="quick").first()
    assert r.model == name and r.roc_auc >= 0.75


def test_unsupported_parameters_are_rejected():
    with pytest.raises(md.UnsupportedParameterError):
        md.resolve_params("xgb", "full", {"reg_alpha": 1.0})
    with pytest.raises(md.UnsupportedParameterError):
        md.resolve_params("lgbm", "full", {"num_leaves": 127})
    with pytest.raises(md.UnsupportedParameterError):
        md.resolve_params("logreg", "tiny")


def test_roundtrip_scores_identically(spark, sf0001, tmp_path):
    rows = q.model_roundtrip(spark, sf0001, str(tmp_path / "model")).collect()
    assert rows and all(abs(r.score_before - r.score_after) <= 1e-12 for r in rows)


def test_roundtrip_builds_the_feature_table_once(spark, sf0001, monkeypatch):
    builds = []
    monkeypatch.setattr(q, "feature_table_build",
                        lambda *a: builds.append(a) or feature_table_build(*a))
    assert q.model_roundtrip(spark, sf0001).count() > 0
    assert len(builds) == 1


def test_recommendations_from_model(spark, sf0001):
    scored = q.score_candidates(spark, sf0001)
    assert scored.filter("score < 0 OR score > 1").count() == 0
    rec = q.recommend_top_k_with_model(spark, sf0001)
    users = scored.select("user_id").distinct().count()
    assert rec.select("user_id").distinct().count() == users
    f1 = m.order_f1_at_k(scored, 10).first().order_f1_topk
    assert f1 >= 0.3


def test_training_set_too_small_is_refused(spark, sf0001):
    tiny = feature_table_build(spark, sf0001).limit(50)
    with pytest.raises(md.TrainingSetError):
        md.train_evaluate(tiny, "logreg")


def test_calibration_bins_cover_every_validation_row(spark, sf0001):
    bins = q.model_calibration(spark, sf0001).collect()
    n_valid = q.score_candidates(spark, sf0001).count()
    assert sum(b.n_rows for b in bins) == n_valid
    assert all(b.lower <= b.mean_score <= b.upper for b in bins)


def test_stored_features_train_like_built_ones(spark, sf0001, tmp_path):
    path = str(tmp_path / "features")
    feature_table_build(spark, sf0001).write.parquet(path)
    stored = q.train_stored_features(spark, path, seed=7, test_size=0.3, k=5).first()
    assert stored.topk == 5 and stored.roc_auc >= 0.7
    share = stored.n_valid / (stored.n_valid + stored.n_train)
    assert 0.2 < share < 0.4


def test_stored_run_reports_its_shoppers_and_settings(spark, sf0001, tmp_path):
    path = str(tmp_path / "features")
    feature_table_build(spark, sf0001).write.parquet(path)
    run = q.train_stored_features(spark, path, seed=7, test_size=0.25, k=5, fill="mean").first()
    users = spark.read.parquet(path).select("user_id").distinct().count()
    assert run["seed"] == 7 and run["n_valid_users"] == -(-users // 4)
    assert run["n_train_users"] == users - run["n_valid_users"]


@pytest.mark.parametrize("setting", [{"k": 0}, {"seed": -1}, {"test_size": 1.0}, {"fill": "nearest"}])
def test_impossible_settings_are_refused(spark, setting):
    features = spark.createDataFrame([], "user_id long, product_id long, y int, a double")
    with pytest.raises(md.UnsupportedParameterError):
        md.train_evaluate(features, "logreg", **setting)


def test_features_are_trained_from_columnar_files(spark):
    rows = spark.range(600).select(
        (F.col("id") % 60).alias("user_id"), F.col("id").alias("product_id"),
        (F.col("id") % 3 == 0).cast("int").alias("y"), (F.col("id") % 7 / 2).alias("amount"))
    result = md.train_evaluate(rows, "logreg", overrides={"max_iter": 1})
    plan = result.valid._jdf.queryExecution().optimizedPlan().toString()
    assert "parquet" in plan and "Range (" not in plan
    assert result.record["n_train"] + result.record["n_valid"] == 600
