"""Training runs over the feature table, and what is done with a model.

The boosted runs train 2,000 and 4,000 trees. MLlib builds one tree after the
other, so a trial run may name the ``quick`` preset of 20 trees. Each run record
names its preset.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basket_engine.operators import metrics as m
from basket_engine.operators import models as md
from basket_engine.operators import preprocess as pp
from basket_engine.plans.features import feature_table_build
from basket_engine.session import work_dir
from basket_engine.sources.sinks import write_json_record, write_single_csv
from basket_engine.sources.tables import read_features

SEED = 42
TEST_SIZE = 0.2
TOP_K = 10
BOOSTED_PRESET = "full"


def run_model(spark, data_dir, model, preset="full", record_dir=None, model_dir=None, split=None,
              save=True, features=None, seed=SEED, test_size=TEST_SIZE, k=TOP_K, overrides=None,
              fill="median"):
    """Train and evaluate one model on ``features``, or on those built from
    ``data_dir``. With ``save`` the fitted pipeline and the run record (JSON)
    are stored, by default under the session's work folder. ``overrides``
    replaces single settings of the preset; ``fill`` says what replaces missing
    numbers."""
    if features is None:
        features = feature_table_build(spark, data_dir)
    result = md.train_evaluate(features, model, preset=preset, seed=seed, test_size=test_size,
                               k=k, split=split, overrides=overrides, fill=fill)
    if save:
        run_id = uuid.uuid4().hex[:12]
        model_dir = model_dir or work_dir(spark, f"models/{model}-{run_id}")
        record_dir = record_dir or work_dir(spark, "runs")
        result.model.write().overwrite().save(model_dir)
        write_json_record(spark, md.metrics_file_record(result.record),
                          f"{record_dir.rstrip('/')}/metrics_{model}_{run_id}.json")
    return result


def train_logreg_run(spark: SparkSession, data_dir: str, record_dir: str | None = None,
                     model_dir: str | None = None) -> DataFrame:
    """Class-weighted logistic regression: one validation run record."""
    r = run_model(spark, data_dir, "logreg", record_dir=record_dir, model_dir=model_dir)
    return md.record_frame(spark, [r.record])


def train_boosted_run(spark: SparkSession, data_dir: str, preset: str = BOOSTED_PRESET,
                      record_dir: str | None = None, model_dir: str | None = None) -> DataFrame:
    """Unweighted gradient-boosted trees: one validation run record."""
    r = run_model(spark, data_dir, "xgb", preset, record_dir, model_dir)
    return md.record_frame(spark, [r.record])


def train_boosted_balanced_run(spark: SparkSession, data_dir: str, preset: str = BOOSTED_PRESET,
                               record_dir: str | None = None,
                               model_dir: str | None = None) -> DataFrame:
    """Class-weighted, deeper gradient-boosted trees: one run record."""
    r = run_model(spark, data_dir, "lgbm", preset, record_dir, model_dir)
    return md.record_frame(spark, [r.record])


def train_stored_features(spark: SparkSession, features_path: str, model: str = "logreg",
                          **settings) -> DataFrame:
    """Train on a feature table written earlier: one validation run record.

    ``settings`` are those of :func:`run_model`: seed, test_size, k, fill,
    preset, overrides and where to store the results."""
    r = run_model(spark, None, model, features=read_features(spark, features_path), **settings)
    return md.record_frame(spark, [r.record], md.STORED_RECORD_SCHEMA)


def model_comparison(spark: SparkSession, data_dir: str, record_dir: str | None = None,
                     leaderboard_path: str | None = None,
                     preset: str = BOOSTED_PRESET) -> DataFrame:
    """The three classifiers on one shared user split, ranked by ROC-AUC
    (ties by model name), metrics rounded half to even after ranking."""
    stored = work_dir(spark, f"features/comparison-{uuid.uuid4().hex[:12]}")
    feature_table_build(spark, data_dir).write.parquet(stored)
    features = spark.read.parquet(stored)
    split = pp.user_group_split(features, TEST_SIZE, SEED).checkpoint(eager=True)
    records = [run_model(spark, data_dir, model, chosen, record_dir, split=split,
                         features=features).record
               for model, chosen in (("logreg", "full"), ("xgb", preset), ("lgbm", preset))]
    runs = md.record_frame(spark, records)
    # Three rows: one ordered window over them is trivially bounded.
    w = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model"))
    board = runs.select(
        "model", F.row_number().over(w).cast("int").alias("rank"),
        *[F.bround(c, 4).alias(c) for c in ("roc_auc", "pr_auc", "f1_at_threshold",
                                             "order_f1_topk", "train_secs")], "n_valid")
    leaderboard_path = leaderboard_path or work_dir(spark, f"leaderboards/{uuid.uuid4().hex[:12]}")
    write_single_csv(board.orderBy("rank"), leaderboard_path)
    return board


def _logreg(spark, data_dir):
    return run_model(spark, data_dir, "logreg", save=False)


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class probability of every validation row."""
    return _logreg(spark, data_dir).scored


def recommend_top_k_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best model-scored candidates of each validation shopper."""
    top = m.top_k_per_user(_logreg(spark, data_dir).scored, TOP_K)
    return top.select("user_id", "product_id", "rank", "score")


def model_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Save the fitted pipeline, load it in a new session, score again.

    The validation rows are stored for the new session, which then needs neither
    the training's state nor another build of the feature table."""
    result = _logreg(spark, data_dir)
    path = path or work_dir(spark, f"models/logreg-{uuid.uuid4().hex[:12]}")
    result.model.write().overwrite().save(path)
    valid_path = work_dir(spark, f"features/valid-{uuid.uuid4().hex[:12]}")
    result.valid.write.parquet(valid_path)
    fresh = spark.newSession()
    loaded = PipelineModel.read().session(fresh).load(path)
    after = md.score(loaded, fresh.read.parquet(valid_path)).select(
        "user_id", "product_id", F.col("score").alias("score_after"))
    before = result.scored.select("user_id", "product_id", F.col("score").alias("score_before"))
    return before.join(after, ["user_id", "product_id"], "inner")


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration of the logistic-regression validation scores in ten bins."""
    return m.calibration_bins(_logreg(spark, data_dir).scored, 10)
