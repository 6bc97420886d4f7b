import pytest
from pyspark.sql import types as T

from basket_engine.operators import metrics as m
from basket_engine.plans import evaluation as q
from basket_engine.plans.sql_statements import sql_statement

from sql_comparison import assert_same_rows

CASES = [
    (q.roc_auc, "roc_auc"),
    (q.average_precision, "average_precision"),
    (q.f1_at_threshold, "f1_at_threshold"),
    (q.top_k_per_user, "top_k_per_user"),
    (q.order_f1_per_user, "order_f1_per_user"),
    (q.order_f1_at_k, "order_f1_at_k"),
    (q.order_f1_k_sweep, "order_f1_k_sweep"),
    (q.f1_threshold_sweep, "f1_threshold_sweep"),
    (q.threshold_predict, "threshold_predictions"),
    (q.evaluation_summary, "evaluation_summary"),
    (q.top_k_recommendations, "top_k_recommendations"),
    (q.reorder_rate_by_recency, "reorder_by_recency"),
]

SCHEMA = T.StructType([T.StructField("user_id", T.LongType()),
                       T.StructField("product_id", T.LongType()),
                       T.StructField("y", T.IntegerType()),
                       T.StructField("score", T.DoubleType())])


@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement(spark, sf0001, query, sql):
    assert_same_rows(query(spark, sf0001), sf0001, sql_statement(sql))


@pytest.fixture(scope="module")
def small_scored(spark):
    rows = [(1, 10, 1, 0.9), (1, 20, 0, 0.5), (1, 30, 1, 0.5), (2, 10, 0, 0.8), (2, 40, 0, 0.1),
            (3, 10, 1, 0.3)]
    return spark.createDataFrame(rows, SCHEMA)


def test_hand_checked_values(small_scored):
    assert m.roc_auc(small_scored).first().roc_auc == pytest.approx(5.5 / 9)
    assert m.average_precision(small_scored).first().pr_auc == pytest.approx(0.7)
    assert m.f1_at_threshold(small_scored).first().f1_at_threshold == pytest.approx(4 / 7)
    assert m.order_f1_at_k(small_scored, 2).first().order_f1_topk == pytest.approx(0.5)


def test_bucketed_prefix_sums_equal_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(u, p, rnd.randint(0, 1), round(rnd.random(), 2)) for u in range(40) for p in range(25)]
    df = spark.createDataFrame(rows, SCHEMA)
    pos = [r[3] for r in rows if r[2] == 1]
    neg = [r[3] for r in rows if r[2] == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    for buckets in (1, 3, 64):
        got = m.roc_auc(df, n_buckets=buckets).first().roc_auc
        assert got == pytest.approx(wins / (len(pos) * len(neg)), abs=1e-12)


def test_single_class_gives_null(spark):
    df = spark.createDataFrame([(1, 1, 0, 0.2), (1, 2, 0, 0.4)], SCHEMA)
    assert m.roc_auc(df).first().roc_auc is None
    assert m.average_precision(df).first().pr_auc is None


def test_approx_auc_close_to_exact(spark, sf0001):
    exact = q.roc_auc(spark, sf0001).first().roc_auc
    est = q.approx_roc_auc(spark, sf0001).first().roc_auc_est
    assert abs(exact - est) <= 0.01


def test_top_k_rejects_non_positive_k(small_scored):
    with pytest.raises(ValueError):
        m.top_k_per_user(small_scored, 0)
