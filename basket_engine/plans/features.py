"""Feature queries over a folder of input tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
tables are read with their declared schemas and checked for existence first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket_engine.operators import features as fe
from basket_engine.operators.joins import bounded_broadcast
from basket_engine.sources.tables import BUILD_TABLES, read_tables


def _history(spark, data_dir):
    t = read_tables(spark, data_dir, ("shop_orders", "order_products__prior"))
    return t, fe.purchase_lines(t["shop_orders"], t["order_products__prior"])


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table, one row per history pair of a shopper
    with a target order."""
    t = read_tables(spark, data_dir, BUILD_TABLES)
    return fe.feature_table(t["shop_orders"], t["order_products__prior"],
                            t["order_products__train"], t["products"])


def labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table's rows without their product columns."""
    t = read_tables(spark, data_dir, BUILD_TABLES)
    return fe.labelled_history(t["shop_orders"], t["order_products__prior"],
                               t["order_products__train"])


def purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every history line with its shopper, order number and day gap; repeats kept."""
    return _history(spark, data_dir)[1]


def user_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """History statistics of every (shopper, product) pair."""
    return fe.user_product_stats(_history(spark, data_dir)[1])


def user_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's highest history order number, empty baskets included."""
    t = read_tables(spark, data_dir, ("shop_orders",))
    return fe.user_last_order(t["shop_orders"])


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, exact distinct buyers and mean reorder flag of every product in the history."""
    return fe.product_popularity(_history(spark, data_dir)[1])


def candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (shopper, product) pairs of the history: the candidates."""
    return fe.candidate_pairs(_history(spark, data_dir)[1])


def target_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (shopper, product) pairs of the target baskets, y = 1."""
    t = read_tables(spark, data_dir, ("shop_orders", "order_products__train"))
    return fe.target_labels(t["shop_orders"], t["order_products__train"])


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of shoppers with a target order, labelled bought again or not."""
    t = read_tables(spark, data_dir, ("shop_orders", "order_products__prior",
                                      "order_products__train"))
    lines = fe.purchase_lines(t["shop_orders"], t["order_products__prior"])
    labels = fe.target_labels(t["shop_orders"], t["order_products__train"])
    return fe.labelled_pairs(fe.candidate_pairs(lines), labels, t["shop_orders"])


def user_product_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """History orders passed since each pair was last bought."""
    t, lines = _history(spark, data_dir)
    pairs = lines.groupBy("user_id", "product_id").agg(
        F.max("order_number").alias("last_prior_ordnum"))
    return fe.user_product_recency(pairs, fe.user_last_order(t["shop_orders"]))


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue product with its aisle and department names."""
    t = read_tables(spark, data_dir, ("products", "aisles", "departments"))
    return fe.product_categories(t["products"], t["aisles"], t["departments"])


def department_reorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """History lines per department: lines, shoppers, products, reorder rate
    and share of all lines. Lines of unknown products form the NULL
    department. Distinct counts are rolled up from a (department, user) and a
    (department, product) pre-aggregate, each collapsed map-side first."""
    t = read_tables(spark, data_dir, ("shop_orders", "order_products__prior", "products",
                                      "departments"))
    lines = fe.purchase_lines(t["shop_orders"], t["order_products__prior"])
    catalogue = bounded_broadcast(t["products"].select("product_id", "department_id"))
    dl = lines.select("user_id", "product_id", "reordered").join(catalogue, "product_id", "left")
    per_product = (dl.groupBy("department_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("reordered").alias("r")))
    totals = (per_product.groupBy("department_id")
              .agg(F.sum("n").cast("bigint").alias("n_lines"),
                   F.count(F.lit(1)).alias("n_products"),
                   F.sum("r").alias("_r")))
    users = (dl.select("department_id", "user_id").distinct()
             .groupBy("department_id").agg(F.count(F.lit(1)).alias("n_users")))
    all_lines = lines.select(F.count(F.lit(1))).scalar()
    names = bounded_broadcast(t["departments"].select("department_id", "department"))
    return (totals.join(users, totals["department_id"].eqNullSafe(users["department_id"]))
            .select(totals["department_id"], "n_lines", "n_users", "n_products", "_r")
            .join(names, "department_id", "left")
            .select("department_id", "department", "n_lines", "n_users", "n_products",
                    (F.col("_r").cast("double") / F.col("n_lines").cast("double"))
                    .alias("reorder_rate"),
                    (F.col("n_lines").cast("double") / all_lines.cast("double"))
                    .alias("share_of_lines")))
