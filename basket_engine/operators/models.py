"""Classifiers, scoring and the train-and-evaluate run.

A run splits the feature table by whole users, fits preprocessing and the
classifier on the training side only, scores the validation side and
computes the four metrics there. The fitted preprocessing and the
classifier form one ``PipelineModel`` that is saved and loaded as a unit.

Training rows are stored in the session's shared folder, since fits read them
many times. For boosted trees, which sample rows, they are first laid out
deterministically (hash partitions by key, sorted within each), so that an
executor loss does not change the result.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basket_engine.functions.ordering import ordered_prefix_sums
from basket_engine.operators import metrics as m
from basket_engine.operators import preprocess as pp
from basket_engine.operators.logistic import fit_logistic
from basket_engine.operators.profile import training_set_check
from basket_engine.session import ensure_checkpoint_dir, stored

log = logging.getLogger(__name__)

# Classifier settings of each model family. "full" is the complete setting;
# smaller named presets exist only because MLlib boosting builds trees one
# job at a time, and each run record says which preset produced it.
PRESETS: dict[str, dict[str, dict]] = {
    "logreg": {
        "full": {"max_iter": 1000, "c": 1.0, "balanced": True, "tol": 1e-6},
    },
    "xgb": {
        "full": {"n_trees": 2000, "learning_rate": 0.05, "max_depth": 6, "subsample": 0.8,
                 "colsample": 0.8, "max_bins": 256, "balanced": False},
        "quick": {"n_trees": 20, "learning_rate": 0.3, "max_depth": 6, "subsample": 0.8,
                  "colsample": 0.8, "max_bins": 256, "balanced": False},
    },
    # The deeper balanced trees keep at least 20 rows per leaf, the usual
    # default of leaf-wise boosters, so depth 8 does not memorise small data.
    "lgbm": {
        "full": {"n_trees": 4000, "learning_rate": 0.03, "max_depth": 8, "subsample": 0.8,
                 "colsample": 0.8, "max_bins": 256, "balanced": True, "min_instances": 20},
        "quick": {"n_trees": 20, "learning_rate": 0.3, "max_depth": 8, "subsample": 0.8,
                  "colsample": 0.8, "max_bins": 256, "balanced": True, "min_instances": 20},
    },
}

SUPPORTED = {
    "logreg": {"max_iter", "c", "balanced", "tol"},
    "xgb": {"n_trees", "learning_rate", "max_depth", "subsample", "colsample", "max_bins",
            "balanced", "min_instances"},
    "lgbm": {"n_trees", "learning_rate", "max_depth", "subsample", "colsample", "max_bins",
             "balanced", "min_instances"},
}


class UnsupportedParameterError(ValueError):
    """A requested setting that the trainer cannot honour."""


class TrainingSetError(ValueError):
    """The training side is too small or has a single class."""


def resolve_params(model: str, preset: str = "full", overrides: dict | None = None) -> dict:
    """Preset settings with overrides; unknown settings are rejected."""
    if model not in PRESETS:
        raise UnsupportedParameterError(f"unknown model {model!r}")
    if preset not in PRESETS[model]:
        raise UnsupportedParameterError(f"model {model!r} has no preset {preset!r}")
    params = dict(PRESETS[model][preset])
    for k, v in (overrides or {}).items():
        if k not in SUPPORTED[model]:
            raise UnsupportedParameterError(f"{model} cannot honour parameter {k!r}")
        params[k] = v
    return params


def boosted_trees(params: dict, seed: int, features_col: str = "features", label: str = "y"):
    """The MLlib estimator of the boosted models."""
    gbt = GBTClassifier(featuresCol=features_col, labelCol=label,
                        maxIter=int(params["n_trees"]), stepSize=float(params["learning_rate"]),
                        maxDepth=int(params["max_depth"]),
                        subsamplingRate=float(params["subsample"]),
                        featureSubsetStrategy=str(float(params["colsample"])),
                        maxBins=int(params["max_bins"]),
                        minInstancesPerNode=int(params.get("min_instances", 1)),
                        checkpointInterval=10, cacheNodeIds=True, seed=int(seed))
    if params.get("balanced"):
        gbt.setWeightCol("weight")
    return gbt


def score(model, rows: DataFrame, keep=("user_id", "product_id", "y")) -> DataFrame:
    """Positive-class probability of every row."""
    out = model.transform(rows)
    chance = F.col("probability")
    if out.schema["probability"].dataType != DoubleType():  # one chance for each class
        chance = vector_to_array(chance)[1]
    return out.select(*keep, chance.alias("score"))


def deterministic_layout(df: DataFrame, n_partitions: int,
                         keys=("user_id", "product_id")) -> DataFrame:
    """Hash partitions by key, sorted within each: the same rows always
    reach the learner in the same order."""
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def training_rows(rows: DataFrame, model: str, params: dict,
                  n_partitions: int | None = None) -> DataFrame:
    """Stored rows for the learner, with class weights if the settings ask for them.

    Raises TrainingSetError when there are too few or only one class."""
    if model == "logreg":  # any order of the rows gives the same coefficients
        train = stored(pp.with_balanced_weights(rows) if params.get("balanced") else rows)
    else:
        n_partitions = n_partitions or int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        train = deterministic_layout(rows, n_partitions)
        if params.get("balanced"):
            train = pp.with_balanced_weights(train)
            train = train.sortWithinPartitions("user_id", "product_id")
        train = train.checkpoint(eager=True)
    check = training_set_check(train).first()
    if not check["passed"]:
        raise TrainingSetError(f"training side has {check['n_rows']} rows and "
                               f"{check['n_classes']} classes; need 100 rows and 2 classes")
    return train


def fit_classifier(train: DataFrame, model: str, params: dict, numeric: list[str],
                   categorical: list[str], seed: int = 42, fill: str = "median"):
    """Fit preprocessing and classifier on all given rows: (model, preprocessing, number of rows)."""
    fitted = pp.fit_preprocessing(train, numeric, categorical, fill)
    n_train = train.count()
    if model == "logreg":
        stage = fit_logistic(train, fitted, float(params["c"]), int(params["max_iter"]),
                             float(params["tol"]), weight="weight" if params.get("balanced") else None)
        return PipelineModel([fitted.coding(), stage]), fitted, n_train
    return pp.preprocessing_pipeline(fitted, boosted_trees(params, seed)).fit(train), fitted, n_train


def backtest(earlier: DataFrame, later: DataFrame, k: int = 10) -> DataFrame:
    """How well the logistic regression fitted on ``earlier`` feature rows ranks
    the ``later`` ones: one row, with the Order-F1 of each shopper's ``k`` most
    bought products beside the model's."""
    params = resolve_params("logreg")
    numeric, categorical = pp.assign_roles(earlier)
    fitted, _, n_train = fit_classifier(training_rows(earlier, "logreg", params), "logreg", params, numeric,
                                        categorical)
    scored = score(fitted, later, ("user_id", "product_id", "y", "times_bought")).checkpoint()
    most_bought = scored.withColumn("score", F.col("times_bought").cast("double"))
    return (m.roc_auc(scored).select("roc_auc")
            .crossJoin(scored.agg(F.count(F.lit(1)).alias("n_test"), F.avg("y").alias("positive_rate")))
            .crossJoin(m.order_f1_at_k(scored, k))
            .crossJoin(m.order_f1_at_k(most_bought, k).select(
                F.col("order_f1_topk").alias("baseline_order_f1")))
            .select(F.lit(n_train).cast("long").alias("n_train"), "n_test", "n_users", "positive_rate",
                    "roc_auc", "order_f1_topk", "baseline_order_f1"))


@dataclass
class RunResult:
    record: dict
    model: object
    scored: DataFrame
    fitted: pp.FittedPreprocessing
    valid: DataFrame          # the feature rows behind ``scored``


def train_evaluate(features: DataFrame, model: str = "logreg", preset: str = "full",
                   seed: int = 42, test_size: float = 0.2, k: int = 10,
                   overrides: dict | None = None, split: DataFrame | None = None,
                   n_partitions: int | None = None, fill: str = "median") -> RunResult:
    """Split, fit, score and evaluate one classifier.

    ``split`` (user_id, side) may be passed to share one holdout between
    models; otherwise it is drawn with ``seed``. ``fill`` says what replaces
    missing numbers: the training side's ``median``, ``mean`` or
    ``most_frequent`` value. Impossible settings are refused before any work.
    """
    if k < 1 or seed < 0 or not 0 < test_size < 1 or fill not in pp.FILL_STRATEGIES:
        raise UnsupportedParameterError(
            f"need k of 1 or more, a seed of 0 or more, a test size between 0 and 1 and a fill of "
            f"{', '.join(pp.FILL_STRATEGIES)}; got {k}, {seed}, {test_size} and {fill}")
    spark = features.sparkSession
    params = resolve_params(model, preset, overrides)
    ensure_checkpoint_dir(spark)
    # Read by the roles, the split and both sides: computed once.
    features = stored(features)
    numeric, categorical = pp.assign_roles(features)
    split = split if split is not None else pp.user_group_split(features, test_size, seed)
    sided = pp.with_side(features, split)
    valid = sided.filter(F.col("side") == "valid").drop("side")
    train = training_rows(sided.filter(F.col("side") == "train").drop("side"), model, params,
                          n_partitions)
    started = time.perf_counter()
    pipeline_model, fitted, n_train = fit_classifier(train, model, params, numeric, categorical, seed,
                                                     fill)
    train_secs = time.perf_counter() - started
    scored = stored(score(pipeline_model, valid))
    metrics = m.evaluation_summary(scored, k=k, t=0.5).first().asDict()
    record = {
        "model": model, "topk": int(k), "n_train": int(n_train), "n_valid": int(metrics["n_rows"]),
        "roc_auc": metrics["roc_auc"], "pr_auc": metrics["pr_auc"],
        "f1_at_threshold": metrics["f1_at_threshold"],
        "order_f1_topk": metrics["order_f1_topk"],
        "num_features": int(fitted.width), "cat_features": int(len(categorical)),
        "train_secs": float(train_secs), "seed": int(seed), "preset": preset, "fill": fill,
        "n_train_users": train.select("user_id").distinct().count(),
        "n_valid_users": scored.select("user_id").distinct().count(),
    }
    log.info("trained %s (preset %s): %s", model, preset, record)
    return RunResult(record, pipeline_model, scored, fitted, valid)


def shuffled_column_importance(model, rows: DataFrame, columns: list[str], seed: int = 42,
                               keys=("user_id", "product_id")) -> DataFrame:
    """(column_name, roc_auc, roc_auc_shuffled, importance, rank): how far a
    fitted model's ROC-AUC falls when one column's values change places.

    All rows are put in a random order that follows from ``seed`` and the keys,
    and each takes the column's value from the row before it, the first from the
    last: a random rearrangement of all values, missing ones included, found
    with one join and no single-task step. The model scores every row once as it
    is and once for each column.
    """
    others = [c for c in rows.columns if c not in (*keys, *columns)]
    order = rows.select(*keys, *others, *columns, F.lit(1).alias("_one"),
                        F.xxhash64(F.lit(int(seed)), *keys).alias("_h"))
    ranked = ordered_prefix_sums(order, "_h", ["_one"], tie_break=keys).checkpoint()
    n_rows = ranked.count()
    donors = ranked.select((F.col("cum__one") % n_rows + 1).alias("cum__one"),
                           F.struct(*columns).alias("_donor"))
    variants = F.array(*[F.struct(F.lit(changed).alias("column_name"), *[
        (F.col(f"_donor.{c}") if c == changed else F.col(c)).alias(c) for c in columns])
        for changed in ("", *columns)])
    changed = ranked.join(donors, "cum__one").select(*others, F.inline(variants))
    areas = m.roc_auc_by(score(model, changed, ("column_name", "y")), ["column_name"]).checkpoint()
    whole = areas.filter("column_name = ''").select("roc_auc").scalar()
    falls = (areas.filter("column_name != ''")
             .select("column_name", whole.alias("roc_auc"), F.col("roc_auc").alias("roc_auc_shuffled"),
                     (whole - F.col("roc_auc")).alias("importance")))
    # One row per column: a single ordered window is bounded.
    by_fall = Window.orderBy(F.col("importance").desc_nulls_last(), "column_name")
    return falls.withColumn("rank", F.row_number().over(by_fall).cast("int"))


def expected_buyers(scored: DataFrame) -> DataFrame:
    """Per product: shoppers who may buy it again, and the sum of their probabilities."""
    return scored.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_candidates"),
                                            F.sum("score").alias("expected_buyers"))


RECORD_SCHEMA = ("model string, topk bigint, n_train bigint, n_valid bigint, roc_auc double, "
                 "pr_auc double, f1_at_threshold double, order_f1_topk double, "
                 "num_features bigint, cat_features bigint, train_secs double")


STORED_RECORD_SCHEMA = ("model string, seed bigint, topk bigint, n_train_users bigint, "
                        "n_valid_users bigint, n_train bigint, n_valid bigint, roc_auc double, "
                        "pr_auc double, f1_at_threshold double, order_f1_topk double")


def record_frame(spark, records: list[dict], schema: str = RECORD_SCHEMA) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in records], schema)


def metrics_file_record(record: dict) -> dict:
    """The run record under the keys of a metrics file (``f1_at_0.5``)."""
    out = dict(record)
    out["f1_at_0.5"] = out.pop("f1_at_threshold")
    return out
