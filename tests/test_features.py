import pytest
from pyspark.sql import functions as F

from basket_engine.operators import features as fe
from basket_engine.plans import features as q
from basket_engine.plans.sql_statements import sql_statement
from basket_engine.sources.tables import SCHEMAS

from sql_comparison import assert_same_rows

CASES = [
    (q.purchase_lines, "history_lines"),
    (q.user_product_stats, "pair_statistics"),
    (q.user_last_order, "last_history_order"),
    (q.product_popularity, "product_popularity"),
    (q.candidate_pairs, "candidate_pairs"),
    (q.target_labels, "target_labels"),
    (q.labelled_pairs, "labelled_pairs"),
    (q.user_product_recency, "pair_recency"),
    (q.product_categories, "product_categories"),
    (q.department_reorder_profile, "department_profile"),
    (q.feature_table_build, "feature_table"),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_matches_sql_statement(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), data_dir, sql_statement(sql))


def _tiny(spark):
    # A hand-made basket history: three shoppers, one with an empty order,
    # a product missing from the catalogue and one with an unknown aisle.
    orders = spark.createDataFrame([
        (1, 1, "prior", 1, 0, 8, None), (2, 1, "prior", 2, 3, 9, 10.0),
        (3, 1, "prior", 3, 5, 10, 20.0), (4, 1, "train", 4, 1, 11, 7.0),
        (5, 2, "prior", 1, 2, 12, None), (6, 2, "prior", 2, 2, 13, 30.0),
        (7, 2, "train", 3, 6, 14, 5.0), (8, 3, "prior", 1, 4, 15, None),
        (9, 3, "test", 2, 4, 16, 3.0)], SCHEMAS["shop_orders"])
    prior = spark.createDataFrame([
        (1, 10, 1, 0), (1, 20, 2, 0), (2, 10, 2, 1), (2, 30, 1, 0), (3, 10, 1, 1),
        (5, 10, 1, 0), (5, 40, 2, 0), (8, 10, 1, 0), (8, 20, 2, 0)],
        SCHEMAS["order_products__prior"])
    train = spark.createDataFrame([(4, 10, 1, 1), (4, 50, 2, 0), (7, 20, 1, 0)],
                                  SCHEMAS["order_products__train"])
    products = spark.createDataFrame([(10, "Milk", 1, 1), (20, "Bread", 2, 1),
                                      (30, "Tea", 9, 2), (50, "Jam", 2, 1)], SCHEMAS["products"])
    return orders, prior, train, products


def test_tiny_feature_table(spark):
    orders, prior, train, products = _tiny(spark)
    rows = {(r.user_id, r.product_id): r for r in
            fe.feature_table(orders, prior, train, products).collect()}
    assert set(rows) == {(1, 10), (1, 20), (1, 30), (2, 10), (2, 40)}
    r = rows[(1, 10)]
    assert (r.y, r.times_bought, r.times_reordered, r.user_prod_reorder_rate) == (1, 3, 2, 1.0)
    assert (r.last_prior_ordnum, r.orders_since_last) == (3, 0)
    assert r.avg_add_to_cart_pos == pytest.approx(4 / 3) and r.avg_days_since_prior == 15.0
    assert (r.prod_cnt, r.prod_users, r.prod_avg_reorder_rate) == (5, 3, 0.4)
    assert rows[(1, 20)].avg_days_since_prior is None and rows[(1, 20)].orders_since_last == 2
    assert rows[(2, 10)].orders_since_last == 1  # empty order 6 counts
    assert rows[(2, 40)].aisle_id is None and rows[(1, 30)].aisle_id == 9
    assert rows[(2, 10)].y == 0 and rows[(1, 20)].y == 0


def test_feature_table_independent_of_partitioning(spark, sf0001):
    base = q.feature_table_build(spark, sf0001)
    a = sorted(tuple(r) for r in base.collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(tuple(r) for r in q.feature_table_build(spark, sf0001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_rollup_equals_direct_popularity(spark, sf0001):
    t = {n: spark.read.parquet(f"{sf0001}/{n}.parquet")
         for n in ("shop_orders", "order_products__prior")}
    lines = fe.purchase_lines(t["shop_orders"], t["order_products__prior"])
    direct = lines.groupBy("product_id").agg(F.count("*").alias("c"),
                                             F.countDistinct("user_id").alias("u"))
    rolled = fe.product_popularity(lines).select("product_id", F.col("prod_cnt").alias("c"),
                                                 F.col("prod_users").alias("u"))
    assert sorted(direct.collect()) == sorted(rolled.collect())


def test_lines_are_joined_to_orders_without_sorting_them(spark):
    orders = spark.createDataFrame(
        [(1, 7, "prior", 1, 0, 9, None), (2, 7, "train", 2, 6, 9, 3.0)],
        "order_id long, user_id long, eval_set string, order_number long, order_dow long, "
        "order_hour_of_day long, days_since_prior_order double")
    lines = spark.createDataFrame([(1, 5, 1, 0), (1, 5, 1, 0)],
                                  "order_id long, product_id long, add_to_cart_order long, reordered long")
    for rows in (fe.pair_history(orders, lines, lines.limit(0)), fe.purchase_lines(orders, lines),
                 fe.timing_features(orders, lines)):
        assert rows.count() > 0
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan
