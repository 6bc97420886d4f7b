import math
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from basket_engine.functions.ordering import exact_medians
from basket_engine.operators import preprocess as pp
from basket_engine.plans import preparation as q
from basket_engine.plans.sql_statements import sql_statement

from sql_comparison import assert_same_rows, duck_rows

CASES = [
    (q.label_distribution, "label_balance"),
    (q.training_set_check, "training_set_check"),
    (q.balanced_weights, "class_weights"),
    (q.column_cardinality, "feature_cardinality"),
    (q.column_roles, "feature_roles"),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement(spark, sf0001, query, sql):
    assert_same_rows(query(spark, sf0001), sf0001, sql_statement(sql))


def test_exact_medians_brute_force(spark):
    import random
    rnd = random.Random(3)
    rows = [("a", float(rnd.randint(0, 30))) for _ in range(501)]
    rows += [("b", rnd.random()) for _ in range(400)] + [("c", 5.0)]
    df = spark.createDataFrame(rows, "column_name string, value double")
    got = {r.column_name: r.median for r in exact_medians(df, n_buckets=7).collect()}
    for g in ("a", "b", "c"):
        v = sorted(x for k, x in rows if k == g)
        n = len(v)
        want = v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2
        assert got[g] == pytest.approx(want, abs=1e-12)


def test_median_fill_and_scaling_by_hand(spark):
    fit = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    med = pp.numeric_medians(fit, ["x"]).first()
    assert (med.median, med.n_filled) == (3.0, 1)
    sc = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (10.0,)], "x double")
    s = pp.scaling(sc, {"x": 3.0}).first()
    assert s.mean == pytest.approx(4.0) and s.scale == pytest.approx(math.sqrt(10))
    const = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    assert pp.scaling(const, {"x": 7.0}).first().scale == 1.0


def test_one_hot_order_and_unseen(spark):
    train = spark.createDataFrame([(None, 1.0), (2, 2.0), (10, 3.0)], "c bigint, x double")
    fitted = pp.fit_preprocessing(train, [], ["c"])
    assert fitted.vocab["c"] == [-1.0, 2.0, 10.0]
    model = pp.preprocessing_pipeline(fitted).fit(train)
    apply = spark.createDataFrame([(None, 0.0), (2, 0.0), (10, 0.0), (99, 0.0)],
                                  "c bigint, x double")
    got = [list(r.features.toArray()) for r in model.transform(apply).collect()]
    assert got == [[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]


def test_group_split_exact_count_disjoint_and_seeded(spark):
    users = spark.createDataFrame([(u,) for u in range(1, 12)], "user_id long")
    a = {r.user_id: r.side for r in pp.user_group_split(users, 0.2, 42).collect()}
    assert sum(1 for s in a.values() if s == "valid") == 3 and len(a) == 11
    many = spark.range(1, 2001).withColumnRenamed("id", "user_id")
    s1 = {r.user_id for r in pp.user_group_split(many, 0.2, 1).filter("side = 'valid'").collect()}
    s2 = {r.user_id for r in pp.user_group_split(many.repartition(7), 0.2, 1)
          .filter("side = 'valid'").collect()}
    s3 = {r.user_id for r in pp.user_group_split(many, 0.2, 2).filter("side = 'valid'").collect()}
    assert len(s1) == 400 and s1 == s2 and s1 != s3


def test_split_summary_and_overlap(spark, sf0001):
    summ = {r.side: r for r in q.split_summary(spark, sf0001).collect()}
    _, rows = duck_rows(sf0001, "SELECT count(*), count(DISTINCT user_id) FROM ("
                        + sql_statement("feature_table") + ")")
    n_rows, n_users = rows[0]
    assert summ["train"].n_rows + summ["valid"].n_rows == n_rows
    assert summ["valid"].n_users == math.ceil(0.2 * n_users)
    ov = q.split_overlap(spark, sf0001).first()
    assert ov.n_users_both == 0 and ov.n_valid_users == summ["valid"].n_users


def test_medians_and_approx_medians(spark, sf0001):
    exact = {r.column_name: r for r in q.impute_numeric_median(spark, sf0001).collect()}
    approx = {r.column_name: r for r in q.approx_median_impute(spark, sf0001).collect()}
    assert set(exact) == set(approx) and exact
    f = q._features(spark, sf0001)
    for c, r in exact.items():
        vals = sorted(x[0] for x in f.select(F.col(c).cast("double")).collect()
                      if x[0] is not None and not math.isnan(x[0]))
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert r.median == pytest.approx(want)
        assert approx[c].n_filled == r.n_filled
        est = approx[c].median_est
        lo = sum(1 for v in vals if v < est)
        hi = sum(1 for v in vals if v <= est)
        assert est in vals and lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_design_matrix_width(spark, sf0001):
    dm = q.design_matrix(spark, sf0001)
    widths = {len(r.features) for r in dm.select("features").collect()}
    assert len(widths) == 1


def test_approx_cardinality_and_buyers(spark, sf0001):
    exact = {r.column_name: r.n_distinct for r in q.column_cardinality(spark, sf0001).collect()}
    for r in q.approx_column_cardinality(spark, sf0001).collect():
        n = exact[r.column_name]
        assert r.below_50 == (n < 50)
        assert r.n_distinct_est == n if n < 100 else abs(r.n_distinct_est - n) <= 0.1 * n
    _, rows = duck_rows(sf0001, sql_statement("product_popularity"))
    truth = {r[0]: r for r in rows}
    for r in q.approx_product_buyers(spark, sf0001).collect():
        t = truth[r.product_id]
        assert r.prod_cnt == t[1] and r.prod_avg_reorder_rate == pytest.approx(t[3])
        assert 1 <= r.prod_users_est <= r.prod_cnt
        tol = 0.1 * t[2] if t[2] >= 100 else 2
        assert abs(r.prod_users_est - t[2]) <= tol


def test_feature_profile_and_gate(spark, sf0001):
    prof = {r.column_name: r for r in q.feature_profile(spark, sf0001).collect()}
    assert len(prof) == 15 and prof["avg_days_since_prior"].n_missing > 0
    gate = {r.check: r.status for r in q.feature_table_check(spark, sf0001).collect()}
    assert len(gate) == 6 and gate["non_empty"] == "pass" and gate["two_classes"] == "pass"
    empty = q._features(spark, sf0001).limit(0)
    from basket_engine.operators.profile import feature_profile
    with pytest.raises(Exception):
        feature_profile(empty).collect()


def test_entirely_missing_column_has_no_median(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 2.0)], "a double, b double")
    exact = {r.column_name: (r.median, r.n_filled) for r in pp.numeric_medians(df, ["a", "b"]).collect()}
    approx = {r.column_name: (r.median_est, r.n_filled)
              for r in pp.approx_numeric_medians(df, ["a", "b"]).collect()}
    assert exact == {"a": (None, 0), "b": (1.5, 0)}
    assert approx["a"] == (None, 0) and approx["b"][1] == 0


def test_assigned_roles_equal_reported_roles(spark, sf0001):
    f = q._features(spark, sf0001)
    numeric, categorical = pp.roles_of(pp.column_roles(f))
    assert pp.assign_roles(f) == (numeric, categorical)


def test_split_drift_brute_force(spark):
    # Made-up rows for the test: two sides, a gap, NaN and NULL values.
    rows = [(1, "train", 1.0), (2, "train", 3.0), (3, "train", float("nan")),
            (4, "valid", 5.0), (5, "valid", None), (6, "valid", 7.0)]
    df = spark.createDataFrame(rows, "user_id long, side string, x double")
    r = pp.split_drift(df, ["x"]).first()
    vals = [1.0, 3.0, 5.0, 7.0]
    assert (r.train_mean, r.valid_mean) == (2.0, 6.0)
    assert r.std_mean_gap == pytest.approx(4.0 / statistics.pstdev(vals))
    assert r.train_missing_pct == pytest.approx(100 / 3) and r.valid_missing_pct == pytest.approx(100 / 3)


def _present(v):
    return v is not None and not math.isnan(v)


def test_standardized_columns_equal_plain_statistics(spark, sf0001):
    got = {r.column_name: r for r in q.standardize_features(spark, sf0001).collect()}
    rows = q._features(spark, sf0001).select(*got).collect()
    assert got
    for c, r in got.items():
        median = statistics.median(x[c] for x in rows if _present(x[c]))
        filled = [float(x[c] if _present(x[c]) else median) for x in rows]
        assert r.mean == pytest.approx(statistics.fmean(filled))
        assert r.scale == pytest.approx(statistics.pstdev(filled) or 1.0)


def test_one_hot_slots_follow_sorted_categories(spark, sf0001):
    got = {}
    for r in q.one_hot_categories(spark, sf0001).collect():
        got.setdefault(r.column_name, {})[float(r.category)] = (r.n_rows, r.slot)
    rows = q._features(spark, sf0001).select(*got).collect()
    assert got
    for c, slots in got.items():
        counts = Counter(float(x[c]) if _present(x[c]) else -1.0 for x in rows)
        assert slots == {v: (counts[v], i - 1 if i else None) for i, v in enumerate(sorted(counts))}


def test_drift_compares_the_sides_of_the_holdout(spark, sf0001):
    sides = {r.user_id: r.side for r in q.user_group_split(spark, sf0001).collect()}
    got = q.feature_drift_by_split(spark, sf0001).collect()
    rows = q._features(spark, sf0001).collect()
    assert got and {x.user_id for x in rows} == set(sides)
    for r in got:
        for side, mean in (("train", r.train_mean), ("valid", r.valid_mean)):
            assert mean == pytest.approx(statistics.fmean(
                x[r.column_name] for x in rows
                if sides[x.user_id] == side and _present(x[r.column_name])))


def test_other_fills_match_sql_statement(spark, odd):
    assert_same_rows(q.impute_numeric_strategies(spark, odd), odd, sql_statement("numeric_fills"))


def test_most_frequent_value_takes_the_smallest_of_ties(spark):
    nan = float("nan")
    df = spark.createDataFrame([(2.0, None), (2.0, nan), (-1.0, None), (-1.0, nan), (nan, None), (7.0, None)],
                               "a double, b double")
    got = {(r["column_name"], r["strategy"]): (r["fill_value"], r["n_filled"])
           for r in pp.numeric_means_and_modes(df, ["a", "b"]).collect()}
    assert got == {("a", "mean"): (1.8, 1), ("a", "most_frequent"): (-1.0, 1),
                   ("b", "mean"): (None, 0), ("b", "most_frequent"): (None, 0)}
    assert pp.numeric_fills(df, ["a", "b"], "most_frequent") == {"a": -1.0, "b": None}
    with pytest.raises(ValueError):
        pp.numeric_fills(df, ["a"], "nearest")


def test_drift_reads_the_rows_once(spark):
    df = spark.range(10).selectExpr("id AS x", "IF(id < 5, 'train', 'valid') AS side")
    plan = pp.split_drift(df, ["x"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Range (") == 1


def test_preparation_counts_distinct_values_only_where_a_role_needs_them(spark, sf0001, monkeypatch):
    monkeypatch.setattr(pp, "column_cardinality", None)
    assert q.approx_median_impute(spark, sf0001).count() > 0
    matrix = q.design_matrix(spark, sf0001)
    assert "Join" not in matrix._jdf.queryExecution().optimizedPlan().toString()  # joined once, stored
