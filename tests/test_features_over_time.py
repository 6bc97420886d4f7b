import pytest
from basket_engine.operators.features import earlier_baskets, pair_history, timing_features


def test_timing_of_one_shopper(spark):
    rows = [(10, 1, "prior", 1, 0, 1, None), (11, 1, "prior", 2, 3, 1, 7.0), (12, 1, "prior", 3, 6, 1, float("nan")),
            (13, 1, "prior", 4, 2, 1, 5.0), (14, 1, "train", 5, 2, 1, 9.0)]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, eval_set string, order_number long, "
                                         "order_dow long, order_hour_of_day long, days_since_prior_order double")
    lines = spark.createDataFrame([(10, 5), (11, 5), (11, 5), (12, 5), (11, 6), (14, 6)],
                                  "order_id long, product_id long")
    got = {r["product_id"]: tuple(r)[2:] for r in timing_features(orders, lines, recent=2).collect()}
    assert got == {5: (5.0, 3.5, 0.75, 0.5, pytest.approx(2 / 3)), 6: (5.0, None, 0.25, 0.0, 0.0)}


def test_lines_of_both_sets_in_one_table_are_read_once(spark):
    orders = spark.createDataFrame(
        [(i, 1, "prior", i, 1, 9, 2.0) for i in (1, 2, 3)], "order_id long, user_id long, eval_set string, "
        "order_number long, order_dow long, order_hour_of_day long, days_since_prior_order double")
    lines = spark.createDataFrame([(1, 7, 1, 0), (2, 8, 1, 0), (2, 7, 2, 1), (3, 8, 1, 1), (3, 9, 2, 0)],
                                  "order_id long, product_id long, add_to_cart_order long, reordered long")
    earlier = earlier_baskets(orders, 1)
    once, apart = pair_history(earlier, lines, lines), pair_history(earlier, lines, lines.select("*"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, apart.collect()))
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
