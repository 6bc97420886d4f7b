"""Evaluation metrics over scored rows ``(user_id, product_id, y, score)``.

Exact ranking metrics need cumulative counts in score order. A window over
all rows without a partition would put every row in one task, so
:func:`cumulative_by_score` works in two levels: rows are first collapsed to
one row per distinct score, distinct scores are cut into quantile buckets
(order-preserving), each bucket is totalled, the small table of bucket
totals is prefix-summed, and a window INSIDE each bucket adds the running
part. Work per task is bounded by the bucket size, not by the data.

Per-user metrics rank candidates with a window partitioned by user and
filtered on the rank, which Spark turns into a group limit applied before
the shuffle, so even a shopper with a huge history sends only k rows per
map task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.functions.columns import count_if, formula_score
from basket_engine.functions.ordering import ordered_prefix_sums
from basket_engine.session import ensure_checkpoint_dir


def with_formula_score(features: DataFrame) -> DataFrame:
    """Scored rows from feature rows, using the model-free formula score."""
    return features.select("user_id", "product_id", "y", formula_score().alias("score"))


def threshold_predict(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """Positive when the score reaches the threshold (``>=``)."""
    return scored.select("user_id", "product_id", "y", "score",
                         (F.col("score") >= F.lit(t)).cast("int").alias("predicted"))


def _rank_window():
    return Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("product_id").asc())


def top_k_per_user(scored: DataFrame, k: int = 10) -> DataFrame:
    """Each shopper's k best-scored rows; ties go to the lower product_id."""
    if k < 1:
        raise ValueError("k must be positive")
    ranked = scored.withColumn("rank", F.row_number().over(_rank_window()))
    return (ranked.filter(F.col("rank") <= k)
            .select("user_id", "product_id", "score", F.col("rank").cast("int").alias("rank"),
                    "y"))


def score_histogram(scored: DataFrame) -> DataFrame:
    """One row per distinct score with its positive and negative counts."""
    return (scored.groupBy("score")
            .agg(F.sum(F.col("y").cast("bigint")).alias("pos"),
                 F.sum((1 - F.col("y")).cast("bigint")).alias("neg")))


def cumulative_by_score(hist: DataFrame, cols=("pos", "neg"),
                        n_buckets: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over all rows with score <= this one
    (ascending), for a table with one row per distinct score."""
    return ordered_prefix_sums(hist, "score", cols, n_buckets=n_buckets)


def ranking_metrics(scored: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC and average precision from ONE histogram of scores.

    ROC-AUC = sum over scores of pos * (negatives below + neg / 2) / (P * N),
    a tied positive/negative pair counting one half. Average precision is
    the step sum over distinct scores, descending: at score s every row at
    or above s is predicted positive and recall grows by pos(s) / P, so
    AP = sum of pos(s) / P * TP(s) / predicted(s).
    """
    hist = score_histogram(scored)
    cum = cumulative_by_score(hist, n_buckets=n_buckets)
    totals = hist.agg(F.struct(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))).scalar()
    p_all, n_all = totals["pos"], totals["neg"]
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    below_neg = (F.col("cum_neg") - F.col("neg")).cast("double")
    tp = (p_all - (F.col("cum_pos") - F.col("pos"))).cast("double")
    fp = n_all.cast("double") - below_neg
    predicted = tp + fp
    part = cum.select(
        (pos * (below_neg + neg / 2.0)).alias("w"),
        (F.try_divide(pos, p_all.cast("double")) * F.try_divide(tp, predicted)).alias("ap"),
        "pos", "neg")
    agg = part.agg(F.sum("w").alias("w"), F.sum("ap").alias("ap"),
                   F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                   F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        F.when(both, F.col("w") / (F.col("n_pos").cast("double")
                                   * F.col("n_neg").cast("double"))).alias("roc_auc"),
        F.when(F.col("n_pos") > 0, F.col("ap")).alias("pr_auc"), "n_pos", "n_neg")


def roc_auc_by(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Exact ROC-AUC of each of a few groups of scores (NULL with one class only)."""
    hist = scored.groupBy(*groups, "score").agg(
        F.sum(F.col("y").cast("bigint")).alias("pos"),
        F.sum((1 - F.col("y")).cast("bigint")).alias("neg"))
    cum = ordered_prefix_sums(hist, "score", ["neg"], group_cols=groups)
    below = (F.col("cum_neg") - F.col("neg")).cast("double")
    return (cum.groupBy(*groups)
            .agg(F.sum(F.col("pos") * (below + F.col("neg") / 2.0)).alias("_w"),
                 F.sum("pos").cast("double").alias("_p"), F.sum("neg").cast("double").alias("_n"))
            .select(*groups, F.try_divide("_w", F.col("_p") * F.col("_n")).alias("roc_auc")))


def roc_auc(scored: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Exact ROC-AUC with its class counts."""
    return ranking_metrics(scored, n_buckets).select("roc_auc", "n_pos", "n_neg")


def average_precision(scored: DataFrame, n_buckets: int | None = None) -> DataFrame:
    """Step-wise area under the precision-recall curve, ties grouped."""
    return ranking_metrics(scored, n_buckets).select("pr_auc")


def confusion_at(scored: DataFrame, t: float = 0.5):
    """tp, fp, fn aggregate expressions at threshold ``t`` (>=)."""
    pred = F.col("score") >= F.lit(t)
    pos = F.col("y") == 1
    return count_if(pred & pos), count_if(pred & ~pos), count_if(~pred & pos)


def _f1(tp, fp, fn):
    den = 2 * tp + fp + fn
    return F.when(den > 0, (2.0 * tp.cast("double")) / den.cast("double")).otherwise(F.lit(0.0))


def f1_at_threshold(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """Positive-class F1 of threshold predictions; 0 when undefined."""
    tp, fp, fn = confusion_at(scored, t)
    agg = scored.agg(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    return agg.select("tp", "fp", "fn",
                      _f1(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1_at_threshold"))


def sweep_thresholds(step_hundredths: int = 5, stop_hundredths: int = 95) -> list[float]:
    """0.05, 0.10, ..., 0.95 as the doubles nearest the decimals."""
    return [float(f"{h / 100:.2f}") for h in range(step_hundredths, stop_hundredths + 1,
                                                   step_hundredths)]


def f1_threshold_sweep(scored: DataFrame, thresholds=None) -> DataFrame:
    """Precision, recall and F1 at each threshold, from ONE pass over the rows."""
    thresholds = thresholds or sweep_thresholds()
    exprs = []
    for i, t in enumerate(thresholds):
        tp, fp, fn = confusion_at(scored, t)
        exprs += [tp.alias(f"tp{i}"), fp.alias(f"fp{i}"), fn.alias(f"fn{i}")]
    wide = scored.agg(*exprs)
    rows = F.array(*[F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                              F.col(f"fp{i}").alias("fp"), F.col(f"fn{i}").alias("fn"))
                     for i, t in enumerate(thresholds)])
    long = wide.select(F.inline(rows))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select(
        "threshold", "tp", "fp", "fn",
        F.when(tp + fp > 0, tp.cast("double") / (tp + fp).cast("double")).otherwise(0.0)
        .alias("precision"),
        F.when(tp + fn > 0, tp.cast("double") / (tp + fn).cast("double")).otherwise(0.0)
        .alias("recall"),
        _f1(tp, fp, fn).alias("f1"))


def _user_totals(scored: DataFrame) -> DataFrame:
    return scored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.sum(F.col("y").cast("bigint")).alias("n_positives"))


def order_f1_per_user(scored: DataFrame, k: int = 10) -> DataFrame:
    """Per shopper: F1 of the top-k predicted basket against the positives;
    a shopper without positives scores 0 and is kept."""
    hits = (top_k_per_user(scored, k).groupBy("user_id")
            .agg(F.sum(F.col("y").cast("bigint")).alias("hits")))
    per = _user_totals(scored).join(hits, "user_id", "left")
    n_pred = F.least(F.lit(k).cast("bigint"), F.col("n_candidates"))
    h = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    return per.select(
        "user_id", "n_candidates", n_pred.alias("n_predicted"), "n_positives", h.alias("hits"),
        F.when(F.col("n_positives") > 0,
               2.0 * h.cast("double") / (n_pred + F.col("n_positives")).cast("double"))
        .otherwise(F.lit(0.0)).alias("f1"))


def order_f1_at_k(scored: DataFrame, k: int = 10) -> DataFrame:
    """Unweighted mean of the per-shopper F1."""
    return (order_f1_per_user(scored, k)
            .agg(F.avg("f1").alias("order_f1_topk"), F.count(F.lit(1)).alias("n_users")))


def baseline_order_f1(features: DataFrame, k: int = 10) -> DataFrame:
    """(baseline, order_f1, mean_predicted, n_users) of three guesses that need
    no model: the shopper's last basket again, the ``k`` products they bought
    most often, and the ``k`` most popular of those they bought before.

    A shopper's F1 is 1 when nothing was predicted and nothing bought. All three
    come out of one shuffle by shopper.
    """
    def among_highest(column: str) -> F.Column:
        w = Window.partitionBy("user_id").orderBy(F.col(column).desc(), "product_id")
        return F.row_number().over(w) <= k

    guesses = {"last_basket": F.col("orders_since_last") == 0,
               "most_bought": among_highest("times_bought"), "most_popular": among_highest("prod_cnt")}
    rows = features.select("user_id", F.col("y").cast("bigint").alias("y"),
                           *[g.cast("bigint").alias(name) for name, g in guesses.items()])
    users = rows.groupBy("user_id").agg(F.sum("y").alias("positives"), *[
        F.struct(F.sum(name).alias("predicted"), F.sum(F.col(name) * F.col("y")).alias("hits"))
        .alias(name) for name in guesses])
    long = users.select("positives", F.inline(F.array(*[
        F.struct(F.lit(name).alias("baseline"), f"{name}.predicted", f"{name}.hits")
        for name in guesses])))
    size = F.col("predicted") + F.col("positives")
    f1 = F.when(size > 0, 2.0 * F.col("hits") / size).otherwise(1.0)
    return long.groupBy("baseline").agg(F.avg(f1).alias("order_f1"),
                                        F.avg("predicted").alias("mean_predicted"),
                                        F.count(F.lit(1)).alias("n_users"))


def expected_f1(chances: np.ndarray) -> np.ndarray:
    """Expected F1 of the first 1, 2, ... products when each is bought
    independently with its chance, from the exact distributions of the counts.

    Time grows with the square of the number of products. The distributions of
    hits are kept at the start of every block only and worked out again inside it.
    """
    n, block = len(chances), math.isqrt(len(chances)) + 1
    starts, hits = [], np.ones(1)
    for first in range(0, n, block):
        starts.append(hits)
        for p in chances[first:first + block]:
            hits = np.convolve(hits, [1 - p, p])
    # At index a - 1: the mean of 1 / (a + purchases among the products not chosen).
    inverse, expected = 1 / np.arange(1.0, 2 * n + 2), np.empty(n)
    for first, hits in zip(range(0, n, block)[::-1], starts[::-1]):
        inside = [hits]
        for p in chances[first:first + block]:
            inside.append(np.convolve(inside[-1], [1 - p, p]))
        for size in range(first + len(inside) - 1, first, -1):
            found = inside[size - first] * np.arange(size + 1)
            expected[size - 1] = 2 * found @ inverse[size - 1:2 * size]
            p = chances[size - 1]
            inverse = p * inverse[1:2 * size] + (1 - p) * inverse[:2 * size - 1]
    return expected


def best_f1_baskets(scored: DataFrame) -> DataFrame:
    """Mark in ``chosen`` the products that make each shopper's best basket.

    It holds the n highest-scored products (ties to the lower product_id), where
    n, at least 1, promises the highest F1 if scores are real chances. A task
    holds one shopper's products at a time, at most the catalogue.
    """
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["score", "product_id"], ascending=[False, True])
        size = expected_f1(rows["score"].to_numpy()).argmax() + 1
        return rows.assign(chosen=np.arange(len(rows)) < size)

    return (scored.select("user_id", "product_id", "y", "score").groupBy("user_id")
            .applyInPandas(choose, "user_id long, product_id long, y int, score double, "
                                   "chosen boolean"))


def order_f1_k_sweep(scored: DataFrame, max_k: int = 20) -> DataFrame:
    """Order-F1 and mean hits for k = 1..max_k from one top-max_k ranking."""
    top = top_k_per_user(scored, max_k)
    hits = top.groupBy("user_id").agg(*[
        F.sum(F.when(F.col("rank") <= k, F.col("y").cast("bigint")).otherwise(0)).alias(f"h{k}")
        for k in range(1, max_k + 1)])
    per = _user_totals(scored).join(hits, "user_id", "left")
    long = per.select("user_id", "n_candidates", "n_positives",
                      F.posexplode(F.array(*[F.coalesce(F.col(f"h{k}"), F.lit(0))
                                             for k in range(1, max_k + 1)]))
                      .alias("pos", "hits"))
    k_col = (F.col("pos") + 1)
    n_pred = F.least(k_col.cast("bigint"), F.col("n_candidates"))
    f1 = (F.when(F.col("n_positives") > 0,
                 2.0 * F.col("hits").cast("double")
                 / (n_pred + F.col("n_positives")).cast("double")).otherwise(0.0))
    return (long.select(k_col.cast("int").alias("k"), f1.alias("f1"), "hits")
            .groupBy("k").agg(F.avg("f1").alias("order_f1_topk"),
                              F.avg(F.col("hits").cast("double")).alias("mean_hits")))


def evaluation_summary(scored: DataFrame, k: int = 10, t: float = 0.5) -> DataFrame:
    """The four metrics of one set of scores in one record.

    The scored rows are checkpointed once (to the session's shared
    checkpoint folder) and then read by the three metric passes.
    """
    spark = scored.sparkSession
    ensure_checkpoint_dir(spark)
    scored = scored.select("user_id", "product_id", "y", "score").checkpoint(eager=True)
    passes = {"ranking": ranking_metrics(scored), "labels": f1_at_threshold(scored, t),
              "baskets": order_f1_at_k(scored, k)}
    # Each pass has one row, taken whole so that it runs once.
    record = spark.range(1).select(*[df.select(F.struct(*df.columns)).scalar().alias(name)
                                     for name, df in passes.items()])
    return record.select(
        "ranking.roc_auc", "ranking.pr_auc", "labels.f1_at_threshold", "baskets.order_f1_topk",
        F.lit(k).cast("bigint").alias("topk"),
        (F.col("ranking.n_pos") + F.col("ranking.n_neg")).alias("n_rows"))


def approx_roc_auc(scored: DataFrame, n_bins: int = 10_000) -> DataFrame:
    """ROC-AUC from an equal-width score histogram; pairs within a bin count
    one half. Error is at most half the share of pairs sharing a bin."""
    rng = scored.agg(F.min("score").alias("lo"), F.max("score").alias("hi"))
    lo = rng.select("lo").scalar()
    hi = rng.select("hi").scalar()
    width = F.when(hi > lo, (hi - lo) / F.lit(float(n_bins))).otherwise(F.lit(1.0))
    b = F.least(F.floor((F.col("score") - lo) / width), F.lit(n_bins - 1)).cast("int")
    hist = (scored.select(b.alias("bin"), "y").groupBy("bin")
            .agg(F.sum(F.col("y").cast("bigint")).alias("pos"),
                 F.sum((1 - F.col("y")).cast("bigint")).alias("neg")))
    # The histogram has at most n_bins rows, so one ordered window is bounded.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    cum = hist.select("pos", "neg", F.coalesce(F.sum("neg").over(w), F.lit(0)).alias("below"))
    agg = cum.agg(F.sum(F.col("pos").cast("double") * (F.col("below") + F.col("neg") / 2.0))
                  .alias("w"),
                  F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                  F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"))
    return agg.select(
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("w") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double")))
        .alias("roc_auc_est"), "n_pos", "n_neg")


def calibration_bins(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Mean score against observed positive rate in equal-width score bins
    over [0, 1]: how far predicted probabilities are from outcomes."""
    b = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    return (scored.select(b.alias("bin"), "score", "y").groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("y").cast("double")).alias("positive_rate"))
            .select("bin", (F.col("bin") / F.lit(float(n_bins))).alias("lower"),
                    ((F.col("bin") + 1) / F.lit(float(n_bins))).alias("upper"),
                    "n_rows", "mean_score", "positive_rate"))
