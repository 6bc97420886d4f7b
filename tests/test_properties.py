"""Property tests: Spark results against brute-force Python on random inputs."""

import math
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basket_engine.operators import features as fe
from basket_engine.operators import metrics as m
from basket_engine.sources.tables import SCHEMAS

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


@st.composite
def baskets(draw):
    # Made-up order histories for the test, with the kinds of dirt the
    # inputs carry: case-variant eval_set, NaN and NULL gaps, repeated
    # lines, lines of unknown orders, products missing from the catalogue.
    orders, oid = [], 1
    for user in range(1, draw(st.integers(2, 5)) + 1):
        n = draw(st.integers(1, 4))
        for k in range(1, n + 1):
            last = k == n
            ev = draw(st.sampled_from(["train", "test", "prior"])) if last else \
                draw(st.sampled_from(["prior", "prior", "prior", "Prior"]))
            gap = None if k == 1 else draw(st.sampled_from([1.0, 7.0, 30.0, float("nan"), None]))
            orders.append((oid, user, ev, k, 0, 0, gap))
            oid += 1
    ids = [o[0] for o in orders] + [999]
    line = st.tuples(st.sampled_from(ids), st.integers(1, 6), st.integers(1, 4),
                     st.integers(0, 1))
    prior = draw(st.lists(line, min_size=1, max_size=30))
    prior += draw(st.lists(st.sampled_from(prior), max_size=3))
    train = draw(st.lists(line, max_size=10))
    products = [(p, f"p{p}", p % 3 + 1, p % 2 + 1) for p in range(1, 6)
                if draw(st.booleans())]
    return orders, prior, train, products


def brute_force(orders, prior, train, products):
    prior_o = {o[0]: o for o in orders if o[2] == "prior"}
    train_o = {o[0]: o for o in orders if o[2] == "train"}
    labelled = {o[1] for o in train_o.values()}
    max_prior = defaultdict(lambda: None)
    for o in prior_o.values():
        max_prior[o[1]] = o[3] if max_prior[o[1]] is None else max(max_prior[o[1]], o[3])
    hist = [(prior_o[l[0]][1], l[1], prior_o[l[0]][3], prior_o[l[0]][6], l[2], l[3])
            for l in prior if l[0] in prior_o]
    pairs, pop = defaultdict(list), defaultdict(list)
    for h in hist:
        pairs[(h[0], h[1])].append(h)
        pop[h[1]].append(h)
    labels = {(train_o[l[0]][1], l[1]) for l in train if l[0] in train_o}
    cat = {p[0]: p for p in products}
    rows = []
    for (u, p), hs in pairs.items():
        if u not in labelled:
            continue
        n = len(hs)
        reord = sum(h[5] for h in hs)
        days = [h[3] for h in hs if h[3] is not None and not math.isnan(h[3])]
        ph = pop[p]
        rows.append((u, p, int((u, p) in labels), n, reord,
                     reord / (n - 1) if n > 1 else 0.0, max(h[2] for h in hs),
                     max_prior[u] - max(h[2] for h in hs), sum(h[4] for h in hs) / n,
                     sum(days) / len(days) if days else None, len(ph),
                     len({h[0] for h in ph}), sum(h[5] for h in ph) / len(ph),
                     cat[p][2] if p in cat else None, cat[p][3] if p in cat else None))
    return rows


def _norm(rows):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows)


@SETTINGS
@given(baskets())
def test_feature_table_equals_brute_force(spark, data):
    orders, prior, train, products = data
    df = fe.feature_table(spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
                          spark.createDataFrame(prior, SCHEMAS["order_products__prior"]),
                          spark.createDataFrame(train, SCHEMAS["order_products__train"]),
                          spark.createDataFrame(products, SCHEMAS["products"]))
    assert _norm(df.collect()) == _norm(brute_force(orders, prior, train, products))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from([0.1, 0.2, 0.5, 0.5, 0.7, 0.9])),
                min_size=2, max_size=60))
def test_ranking_metrics_equal_brute_force(spark, rows):
    data = [(i, i, y, s) for i, (y, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "user_id long, product_id long, y int, score double")
    got = m.ranking_metrics(df, n_buckets=4).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if pos and neg:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert got.roc_auc == pytest.approx(wins / (len(pos) * len(neg)))
    else:
        assert got.roc_auc is None
    if pos:
        ap = 0.0
        for s in sorted({s for _, s in rows}, reverse=True):
            at = [y for y, x in rows if x >= s]
            ap += sum(1 for y, x in rows if x == s and y == 1) / len(pos) * sum(at) / len(at)
        assert got.pr_auc == pytest.approx(ap)
    else:
        assert got.pr_auc is None


def test_editing_target_lines_changes_only_labels(spark, sf0001):
    t = {n: spark.read.parquet(f"{sf0001}/{n}.parquet")
         for n in ("shop_orders", "order_products__prior", "order_products__train", "products")}
    base = fe.feature_table(t["shop_orders"], t["order_products__prior"],
                            t["order_products__train"], t["products"])
    fewer = fe.feature_table(t["shop_orders"], t["order_products__prior"],
                             t["order_products__train"].filter("add_to_cart_order > 2"),
                             t["products"])
    a = {(r.user_id, r.product_id): r for r in base.collect()}
    b = {(r.user_id, r.product_id): r for r in fewer.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert tuple(a[k])[3:] == tuple(b[k])[3:] and b[k].y <= a[k].y


@SETTINGS
@given(st.sets(st.integers(1, 10_000), min_size=1, max_size=300),
       st.sampled_from([0.1, 0.2, 0.25, 0.5, 0.9]), st.integers(0, 2**31))
def test_holdout_size_and_layout_independence(spark, users, test_size, seed):
    from basket_engine.operators.preprocess import user_group_split
    df = spark.createDataFrame([(u,) for u in users], "user_id long")
    a = {r.user_id for r in user_group_split(df, test_size, seed).filter("side = 'valid'").collect()}
    b = {r.user_id for r in user_group_split(df.repartition(3), test_size, seed)
         .filter("side = 'valid'").collect()}
    assert len(a) == math.ceil(test_size * len(users)) and a == b and a <= users
