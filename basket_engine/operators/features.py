"""Purchase-history features: one labelled row per (shopper, product).

The building blocks (history lines, pair statistics, last order, product
popularity, candidates, labels, recency, catalogue names) are exposed one by
one, and :func:`feature_table` fuses them into a single plan:

* order lines of both sets are tagged, unioned and joined to their orders
  once (one shuffle of the line tables, on ``order_id``);
* each shopper's last history order number and whether they have a target
  order are attached to the orders before that join, so they ride along as
  constants of the (user, product) aggregate instead of costing a join of
  the much larger pair table;
* history statistics and the target label come out of ONE aggregation by
  (user_id, product_id), with map-side partial aggregation;
* product popularity is rolled up from the pair aggregate (lines = sum of
  pair counts, buyers = number of pairs), which avoids a distinct aggregate
  and a second pass over the lines; the hot product costs nothing extra
  because partial aggregation collapses it before the shuffle.

``eval_set`` is matched exactly: ``'Prior'`` or ``'train '`` are not history
or target orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.functions.columns import not_nan
from basket_engine.operators.joins import bounded_broadcast
from basket_engine.session import ensure_checkpoint_dir, stored

PRIOR, TRAIN = "prior", "train"

FEATURE_COLUMNS = [
    "user_id", "product_id", "y", "times_bought", "times_reordered",
    "user_prod_reorder_rate", "last_prior_ordnum", "orders_since_last",
    "avg_add_to_cart_pos", "avg_days_since_prior", "prod_cnt", "prod_users",
    "prod_avg_reorder_rate", "aisle_id", "department_id",
]
KEY = ["user_id", "product_id"]

ORDER_COLS = ["order_id", "user_id", "order_number", "order_dow", "order_hour_of_day",
              "days_since_prior_order"]
LINE_COLS = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def history_orders(orders: DataFrame) -> DataFrame:
    """Orders whose ``eval_set`` is exactly 'prior'."""
    return orders.filter(F.col("eval_set") == PRIOR).select(*ORDER_COLS)


def target_orders(orders: DataFrame) -> DataFrame:
    """Orders whose ``eval_set`` is exactly 'train'."""
    return orders.filter(F.col("eval_set") == TRAIN).select(*ORDER_COLS)


def purchase_lines(orders: DataFrame, prior_lines: DataFrame) -> DataFrame:
    """Every history line with its order's shopper, sequence and day gap.

    Inner join on ``order_id``; repeated lines stay repeated, lines of other
    or unknown orders drop out.
    """
    h = history_orders(orders).select("order_id", "user_id", "order_number",
                                      "days_since_prior_order")
    return (prior_lines.select(*LINE_COLS)
            .join(h.hint("shuffle_hash"), "order_id", "inner")
            .select("user_id", "order_id", "order_number", "days_since_prior_order",
                    "product_id", "add_to_cart_order", "reordered"))


def _pair_aggregates(prior_flag=None):
    """Aggregate expressions of the history statistics of a pair.

    With ``prior_flag`` set, only rows where the flag holds contribute (the
    fused plan aggregates history and target lines together).
    """
    def only(c):
        return c if prior_flag is None else F.when(prior_flag, c)

    times_bought = F.count(only(F.lit(1)))
    return [
        times_bought.alias("times_bought"),
        F.coalesce(F.sum(only(F.col("reordered"))), F.lit(0)).cast("bigint").alias("times_reordered"),
        F.max(only(F.col("order_number"))).alias("last_prior_ordnum"),
        F.avg(only(F.col("add_to_cart_order"))).alias("avg_add_to_cart_pos"),
        F.avg(only(not_nan(F.col("days_since_prior_order")))).alias("avg_days_since_prior"),
    ]


def reorder_rate() -> F.Column:
    """times_reordered / (times_bought - 1); 0 for a single purchase."""
    return (F.when(F.col("times_bought") > 1,
                   F.col("times_reordered").cast("double")
                   / (F.col("times_bought") - 1).cast("double"))
            .otherwise(F.lit(0.0)))


def user_product_stats(lines: DataFrame) -> DataFrame:
    """Per (user, product) of the history lines: counts, rate, last order,
    mean cart position and mean day gap (NULL and NaN skipped)."""
    agg = lines.groupBy("user_id", "product_id").agg(*_pair_aggregates())
    return agg.select("user_id", "product_id", "times_bought", "times_reordered",
                      reorder_rate().alias("user_prod_reorder_rate"),
                      "last_prior_ordnum", "avg_add_to_cart_pos", "avg_days_since_prior")


def user_last_order(orders: DataFrame) -> DataFrame:
    """Highest history order number per shopper, taken from the orders so
    that empty baskets count."""
    return (history_orders(orders).groupBy("user_id")
            .agg(F.max("order_number").alias("max_prior_ordnum")))


def popularity_from_pairs(pairs: DataFrame) -> DataFrame:
    """Product popularity rolled up from pair statistics.

    lines = sum of pair line counts, distinct buyers = number of pairs, mean
    reorder flag = reorders / lines. Equal to aggregating the lines directly
    because every line has a user and a reorder flag.
    """
    return (pairs.groupBy("product_id")
            .agg(F.sum("times_bought").cast("bigint").alias("prod_cnt"),
                 F.count(F.lit(1)).alias("prod_users"),
                 F.sum("times_reordered").alias("_reorders"))
            .select("product_id", "prod_cnt", "prod_users",
                    (F.col("_reorders").cast("double") / F.col("prod_cnt").cast("double"))
                    .alias("prod_avg_reorder_rate")))


def product_popularity(lines: DataFrame) -> DataFrame:
    """Per product over all shoppers' history lines: lines, exact distinct
    buyers and mean reorder flag."""
    pairs = (lines.groupBy("user_id", "product_id")
             .agg(F.count(F.lit(1)).alias("times_bought"),
                  F.sum("reordered").alias("times_reordered")))
    return popularity_from_pairs(pairs)


def candidate_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (user, product) pairs of the history."""
    return lines.select("user_id", "product_id").distinct()


def target_labels(orders: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Distinct (user, product) of target-basket lines, with y = 1."""
    t = target_orders(orders).select("order_id", "user_id")
    return (train_lines.select("order_id", "product_id")
            .join(t, "order_id", "inner")
            .select("user_id", "product_id").distinct()
            .withColumn("y", F.lit(1).cast("int")))


def labelled_users(orders: DataFrame) -> DataFrame:
    """Shoppers with at least one target order, even an empty one."""
    return target_orders(orders).select("user_id").distinct()


def labelled_pairs(candidates: DataFrame, labels: DataFrame, orders: DataFrame) -> DataFrame:
    """Candidates of labelled shoppers with y = 1 when in the target basket."""
    return (candidates.join(labelled_users(orders), "user_id", "left_semi")
            .join(labels, KEY, "left")
            .select("user_id", "product_id",
                    F.coalesce(F.col("y"), F.lit(0)).cast("int").alias("y")))


def user_product_recency(pairs: DataFrame, user_last: DataFrame) -> DataFrame:
    """How many history orders have passed since the pair was last bought."""
    return (pairs.select("user_id", "product_id", "last_prior_ordnum")
            .join(user_last, "user_id", "inner")
            .select("user_id", "product_id", "last_prior_ordnum", "max_prior_ordnum",
                    (F.col("max_prior_ordnum") - F.col("last_prior_ordnum"))
                    .alias("orders_since_last")))


def product_categories(products: DataFrame, aisles: DataFrame, departments: DataFrame,
                       max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every catalogue product with its aisle and department names; unknown
    ids keep their row with a NULL name."""
    a = bounded_broadcast(aisles.select("aisle_id", "aisle"), max_broadcast_rows)
    d = bounded_broadcast(departments.select("department_id", "department"), max_broadcast_rows)
    return (products.select("product_id", "product_name", "aisle_id", "department_id")
            .join(a, "aisle_id", "left")
            .join(d, "department_id", "left")
            .select("product_id", "product_name", "aisle_id", "aisle",
                    "department_id", "department"))


def tagged_lines(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """History and target lines in one relation, tagged with their set."""
    p = prior_lines.select(*LINE_COLS, F.lit(PRIOR).alias("eval_set"))
    t = train_lines.select("order_id", "product_id",
                           F.lit(None).cast("bigint").alias("add_to_cart_order"),
                           F.lit(None).cast("bigint").alias("reordered"),
                           F.lit(TRAIN).alias("eval_set"))
    return p.unionByName(t)


def _orders_with_user_facts(orders: DataFrame) -> DataFrame:
    """History and target orders, each carrying the shopper's last history
    order number and whether the shopper has a target order."""
    o = (orders.filter(F.col("eval_set").isin(PRIOR, TRAIN))
         .select("order_id", "user_id", "eval_set", "order_number", "days_since_prior_order"))
    facts = (o.groupBy("user_id")
             .agg(F.max(F.when(F.col("eval_set") == PRIOR, F.col("order_number")))
                  .alias("max_prior_ordnum"),
                  F.max(F.when(F.col("eval_set") == TRAIN, F.lit(1)).otherwise(F.lit(0)))
                  .alias("has_target")))
    return o.join(facts, "user_id", "inner")


def pair_history(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Pair statistics of ALL shoppers with the target flag and the shopper
    facts, from one join and one aggregation (see the module notes).

    Where one table holds the lines of both sets, each line is read and shuffled
    once, and the order it joins tells its set."""
    one_table = prior_lines is train_lines
    lines = prior_lines.select(*LINE_COLS) if one_table else tagged_lines(prior_lines, train_lines)
    o = _orders_with_user_facts(orders)
    # Lines and orders both grow with the data: shuffle both on the key rather
    # than broadcasting an orders table that only looks small in a test. Each
    # task keeps its share of the orders, about a tenth of the lines, in a hash
    # table, so the lines are never sorted. It also spreads the line scan's
    # rows over all shuffle partitions for the aggregation.
    joined = lines.join(o.hint("shuffle_hash"), ["order_id"] if one_table else ["order_id", "eval_set"], "inner")
    is_prior = F.col("eval_set") == PRIOR
    agg = (joined.groupBy("user_id", "product_id")
           .agg(*_pair_aggregates(is_prior),
                F.max(F.when(~is_prior, F.lit(1)).otherwise(F.lit(0))).alias("y"),
                F.max("max_prior_ordnum").alias("max_prior_ordnum"),
                F.max("has_target").alias("has_target")))
    return (agg.filter(F.col("times_bought") > 0)
            .withColumn("user_prod_reorder_rate", reorder_rate())
            .withColumn("orders_since_last",
                        F.col("max_prior_ordnum") - F.col("last_prior_ordnum")))


def labelled_history(orders: DataFrame, prior_lines: DataFrame,
                     train_lines: DataFrame) -> DataFrame:
    """Labelled pair statistics without popularity and catalogue ids: the rows
    of the feature table for jobs that need no product columns."""
    return pair_history(orders, prior_lines, train_lines).filter(F.col("has_target") == 1)


def product_side(popularity: DataFrame, products: DataFrame,
                 max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Popularity with the catalogue ids: one row per product seen in the
    history (products missing from the catalogue keep NULL ids)."""
    catalogue = bounded_broadcast(products.select("product_id", "aisle_id", "department_id"),
                                  max_broadcast_rows)
    return popularity.join(catalogue, "product_id", "left")


def with_product_side(pairs: DataFrame, popularity: DataFrame, products: DataFrame,
                      max_broadcast_rows: int = 1_000_000, materialize: bool = False) -> DataFrame:
    """Pair statistics of all shoppers with product popularity and catalogue ids.

    With ``materialize`` the product side (one row per product) is
    checkpointed and, when its row count is within the bound, broadcast, so
    the pair table is never shuffled for this join.
    """
    side = product_side(popularity, products, max_broadcast_rows)
    if materialize:
        ensure_checkpoint_dir(side.sparkSession)
        side = bounded_broadcast(side.checkpoint(eager=True), max_broadcast_rows)
    return pairs.join(side, "product_id", "left")


def feature_rows(rows: DataFrame, has_target: bool = True) -> DataFrame:
    """The feature columns of shoppers with a target order, or of those without
    one, whose ``y`` is 0 throughout because nobody knows it yet."""
    return (rows.filter(F.col("has_target") == int(has_target))
            .select("user_id", "product_id", F.col("y").cast("int").alias("y"),
                    *FEATURE_COLUMNS[3:]))


def assemble_features(pairs: DataFrame, popularity: DataFrame, products: DataFrame,
                      max_broadcast_rows: int = 1_000_000, materialize: bool = False) -> DataFrame:
    """Feature rows of labelled shoppers from pair statistics (with the
    shopper facts) and product popularity, plus catalogue ids."""
    return feature_rows(with_product_side(pairs, popularity, products, max_broadcast_rows,
                                          materialize))


def feature_table(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame,
                  products: DataFrame, max_broadcast_rows: int = 1_000_000,
                  materialize: bool = True) -> DataFrame:
    """The labelled feature table (15 columns, one row per history pair of a
    shopper who has a target order).

    Popularity is computed over all shoppers BEFORE the labelled-shopper
    filter, so it is the same whichever shoppers are later kept.

    The pair aggregate feeds both the rows and the popularity roll-up. Left
    lazy, column pruning makes the two branches differ and Spark computes
    the aggregate twice; with ``materialize`` it is stored once (in the
    session's shared folder) and read by both, and the small
    product side is broadcast after its size is known.
    """
    return feature_rows(all_pairs(orders, prior_lines, train_lines, products, max_broadcast_rows,
                                  materialize))


def earlier_baskets(orders: DataFrame, shift: int) -> DataFrame:
    """The orders as they stood ``shift`` history orders ago: each shopper's
    ``shift``-th newest one is the target, only older ones are history.

    Newest is the highest order number, ties by order id. Shoppers with fewer
    history orders have no target.
    """
    newest = Window.partitionBy("user_id").orderBy(F.col("order_number").desc(), F.col("order_id").desc())
    return (history_orders(orders).withColumn("_age", F.row_number().over(newest))
            .filter(F.col("_age") >= shift)
            .withColumn("eval_set", F.when(F.col("_age") == shift, TRAIN).otherwise(PRIOR))
            .drop("_age"))


def timing_features(orders: DataFrame, prior_lines: DataFrame, recent: int = 5) -> DataFrame:
    """When each shopper buys each product of their history.

    (user_id, product_id, days_since_last, mean_days_between, share_all,
    share_last_5, weekend_share): days from the last purchase to the shopper's
    last order, mean days between purchases (NULL for a single one), the share
    of all orders and of the ``recent`` last ones that hold the product, and the
    share of purchases on a weekend day (0 or 6). Unknown gaps count as no days.
    """
    days = F.col("days_since_prior_order")
    gap = F.when(~F.isnan(days) & (F.abs(days) != float("inf")), days).otherwise(0.0)
    shopper = Window.partitionBy("user_id")
    in_order = shopper.orderBy("order_number", "order_id")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    dated = history_orders(orders).select(
        "order_id", "user_id", F.sum(gap).over(upto).alias("day"),
        F.row_number().over(in_order).alias("place"), F.count(F.lit(1)).over(shopper).alias("n_orders"),
        F.col("order_dow").isin(0, 6).alias("weekend"))
    dated = dated.withColumn("last_day", F.last("day").over(shopper.orderBy("place").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)))
    # Dealt out by order, repeated lines meet where the join needs them: one shuffle.
    bought = (prior_lines.select("order_id", "product_id").repartition("order_id").distinct()
              .join(dated.hint("shuffle_hash"), "order_id"))
    # Few purchases of a pair share a task here, and a row is smaller than a partial result.
    bought = bought.drop("order_id").repartition("user_id")
    n = F.count(F.lit(1))
    first, last = F.min_by("day", "place"), F.max_by("day", "place")
    return bought.groupBy("user_id", "product_id").agg(
        (F.first("last_day") - last).alias("days_since_last"),
        F.when(n > 1, (last - first) / (n - 1)).alias("mean_days_between"),
        (n / F.first("n_orders")).alias("share_all"),
        (F.count_if(F.col("place") > F.col("n_orders") - recent)
         / F.least(F.first("n_orders"), F.lit(recent))).alias(f"share_last_{recent}"),
        F.avg(F.col("weekend").cast("int")).alias("weekend_share"))


def all_pairs(orders: DataFrame, prior_lines: DataFrame, train_lines: DataFrame,
              products: DataFrame, max_broadcast_rows: int = 1_000_000,
              materialize: bool = True) -> DataFrame:
    """What :func:`feature_rows` takes, for all shoppers of the history; see
    :func:`feature_table` for ``materialize``."""
    pairs = pair_history(orders, prior_lines, train_lines)
    if materialize:
        pairs = stored(pairs)
    return with_product_side(pairs, popularity_from_pairs(pairs), products, max_broadcast_rows,
                             materialize)
