"""Metric queries over the feature table scored with the formula score.

The formula score (times_bought / (times_bought + orders_since_last + 1))
needs no model, so these queries exercise the metric operators on every
feature row of the given tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket_engine.operators import metrics as m
from basket_engine.operators.features import product_categories
from basket_engine.plans.features import feature_table_build, labelled_history
from basket_engine.session import ensure_checkpoint_dir
from basket_engine.sources.tables import read_tables


def formula_scored(spark: SparkSession, data_dir: str, stored: bool = False) -> DataFrame:
    """Every feature row with the formula score.

    ``stored`` checkpoints the four columns, for metrics that read them more
    than once.
    """
    scored = m.with_formula_score(labelled_history(spark, data_dir))
    if stored:
        ensure_checkpoint_dir(spark)
        scored = scored.checkpoint()
    return scored


def roc_auc(spark, data_dir):
    """Exact ROC-AUC of the formula score over all feature rows, ties counting one half."""
    return m.roc_auc(formula_scored(spark, data_dir, stored=True))


def average_precision(spark, data_dir):
    """Step-wise average precision of the formula score, tied scores grouped."""
    return m.average_precision(formula_scored(spark, data_dir, stored=True))


def f1_at_threshold(spark, data_dir):
    """Positive-class F1 of formula-score predictions at 0.5 (score >= 0.5 is positive)."""
    return m.f1_at_threshold(formula_scored(spark, data_dir), 0.5)


def order_f1_per_user(spark, data_dir):
    """Per shopper: the F1 of the ten best-scored candidates against the products bought again."""
    return m.order_f1_per_user(formula_scored(spark, data_dir, stored=True), 10)


def order_f1_at_k(spark, data_dir):
    """Order-F1 at 10: the unweighted mean of the per-shopper F1."""
    return m.order_f1_at_k(formula_scored(spark, data_dir, stored=True), 10)


def evaluation_summary(spark, data_dir):
    """ROC-AUC, average precision, F1 at 0.5 and Order-F1 at 10 of the formula score in one record."""
    return m.evaluation_summary(formula_scored(spark, data_dir), k=10, t=0.5)


def order_f1_k_sweep(spark, data_dir):
    """Order-F1 and mean hits for basket sizes k = 1..20."""
    return m.order_f1_k_sweep(formula_scored(spark, data_dir, stored=True), 20)


def baseline_comparison(spark, data_dir):
    """Order-F1 of three guesses without a model, which a trained one has to beat."""
    return m.baseline_order_f1(feature_table_build(spark, data_dir))


def f1_threshold_sweep(spark, data_dir):
    """Precision, recall and F1 at thresholds 0.05, 0.10, ..., 0.95."""
    return m.f1_threshold_sweep(formula_scored(spark, data_dir))


def threshold_predict(spark, data_dir):
    """Every feature row with its formula score and the yes/no prediction at 0.5."""
    return m.threshold_predict(formula_scored(spark, data_dir), 0.5)


def top_k_per_user(spark, data_dir):
    """Each shopper's ten best-scored candidates, ties to the lower product id."""
    return m.top_k_per_user(formula_scored(spark, data_dir), 10)


def approx_roc_auc(spark, data_dir):
    """ROC-AUC estimated from a 10,000-bin score histogram, with exact class counts."""
    return m.approx_roc_auc(formula_scored(spark, data_dir, stored=True))


def top_k_recommendations(spark, data_dir):
    """Each shopper's ten best formula-scored products with readable names."""
    top = m.top_k_per_user(formula_scored(spark, data_dir), 10)
    t = read_tables(spark, data_dir, ("products", "aisles", "departments"))
    names = product_categories(t["products"], t["aisles"], t["departments"])
    return (top.join(names.select("product_id", "product_name", "aisle", "department"),
                     "product_id", "left")
            .select("user_id", "product_id", "rank", "score", "product_name", "aisle",
                    "department"))


def reorder_rate_by_recency(spark, data_dir):
    """Labelled history pairs grouped by how many orders have passed since
    the product was last bought: pairs, share bought again, mean purchases.
    The shape behind the recency feature."""
    f = feature_table_build(spark, data_dir)
    return (f.groupBy("orders_since_last")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.avg(F.col("y").cast("double")).alias("positive_rate"),
                 F.avg(F.col("times_bought").cast("double")).alias("mean_times_bought")))
