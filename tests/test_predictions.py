from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from basket_engine.operators import metrics as m
from basket_engine.operators import models as md
from basket_engine.plans.evaluation import baseline_comparison
from basket_engine.plans.features import feature_table_build, user_product_stats
from basket_engine.plans.training import run_model


def test_a_column_without_variety_has_no_importance(spark, sf0001):
    features = feature_table_build(spark, sf0001).withColumn("prod_cnt", F.lit(5).cast("long"))
    result = run_model(spark, None, "logreg", features=features, save=False)
    columns = ["prod_cnt", "times_bought", "user_prod_reorder_rate"]
    got = {r["column_name"]: r for r in md.shuffled_column_importance(
        result.model, result.valid, columns).collect()}
    assert set(got) == set(columns) and {r["rank"] for r in got.values()} == {1, 2, 3}
    assert got["prod_cnt"]["importance"] == 0
    assert max(r["importance"] for r in got.values()) >= 0.01
    assert all(r["roc_auc"] == pytest.approx(result.record["roc_auc"], abs=1e-12) for r in got.values())


def test_area_of_each_group_equals_that_of_the_group_alone(spark):
    rows = spark.range(4_000).select(
        (F.col("id") % 3).alias("part"), F.round(F.rand(1), 2).alias("score"),
        (F.rand(2) < F.rand(1)).cast("int").alias("y"))
    rows = rows.union(spark.createDataFrame([(9, 0.5, 1)], "part long, score double, y int")).checkpoint()
    got = {r["part"]: r["roc_auc"] for r in m.roc_auc_by(rows, ["part"]).collect()}
    assert got.pop(9) is None
    assert got == {i: pytest.approx(m.roc_auc(rows.filter(F.col("part") == i)).first()["roc_auc"])
                   for i in range(3)}


def test_nothing_predicted_and_nothing_bought_is_right(spark):
    rows = [(1, 1, 0, 3, 5, 9), (2, 1, 1, 0, 5, 9), (2, 2, 0, 1, 4, 9)]
    features = spark.createDataFrame(rows, "user_id long, product_id long, y int, orders_since_last long, "
                                           "times_bought long, prod_cnt long")
    got = {r["baseline"]: tuple(r)[1:] for r in m.baseline_order_f1(features, k=1).collect()}
    assert got == {"last_basket": (1.0, 0.5, 2), "most_bought": (0.5, 1.0, 2), "most_popular": (0.5, 1.0, 2)}


def test_expected_f1_is_the_mean_over_all_outcomes():
    for chances in ([0.3], [0.9, 0.5, 0.5, 0.1, 0.0], [1.0, 0.7, 0.6, 0.2, 0.2, 0.1, 0.05, 0.01]):
        plain = np.zeros(len(chances))
        for bought in product([0, 1], repeat=len(chances)):
            chance = np.prod([p if b else 1 - p for p, b in zip(chances, bought)])
            plain += [chance * 2 * sum(bought[:n]) / (n + sum(bought)) for n in range(1, len(chances) + 1)]
        assert np.allclose(m.expected_f1(np.array(chances)), plain, atol=1e-12)


def test_best_baskets_take_ties_by_product(spark):
    rows = [(1, 9, 1, 0.8), (1, 3, 0, 0.8), (1, 4, 0, 0.01), (2, 5, 0, 0.0), (2, 4, 0, 0.0)]
    got = m.best_f1_baskets(spark.createDataFrame(rows, "user_id long, product_id long, y int, score double"))
    assert {(r["user_id"], r["product_id"]) for r in got.filter("chosen").collect()} == {(1, 3), (1, 9), (2, 4)}
    assert got.count() == 5
