"""Profiles and gates of the built feature table.

Every profile is one wide aggregate over the table (a few count expressions
per column), turned into one row per column; no per-column job loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket_engine.functions.columns import count_if, is_floating, missing, ratio

REQUIRED_FEATURE_COLUMNS = (
    "user_id", "product_id", "y", "times_bought", "times_reordered", "user_prod_reorder_rate",
    "last_prior_ordnum", "orders_since_last", "avg_add_to_cart_pos", "avg_days_since_prior",
    "prod_cnt", "prod_users", "aisle_id", "department_id",
)


def _present_value(df: DataFrame, name: str):
    """The value where it is present (not NULL, not NaN), else NULL."""
    c = F.col(name)
    return F.when(~F.isnan(c), c) if is_floating(df.schema[name].dataType) else c


def _per_column(df: DataFrame, fields: dict) -> DataFrame:
    """Unpivot a one-row aggregate whose columns are named ``<col>__<field>``."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 *[F.col(f"{c}__{f}").alias(f) for f in fields[c]])
        for c in fields])))


def column_cardinality(df: DataFrame, columns=None) -> DataFrame:
    """Exact distinct non-missing values of every column (0.0 equals -0.0)."""
    columns = columns or df.columns
    agg = df.agg(*[F.count_distinct(_present_value(df, c)).alias(f"{c}__n_distinct")
                   for c in columns])
    return _per_column(agg, {c: ["n_distinct"] for c in columns})


def approx_column_cardinality(df: DataFrame, columns=None, rsd: float = 0.02,
                              exact_below: int = 150) -> DataFrame:
    """Estimated distinct values per column, exact for small counts.

    One pass of HyperLogLog sketches estimates every column; a second pass
    counts exactly only the columns whose estimate is under ``exact_below``,
    which is cheap because such columns collapse to a handful of values
    map-side. ``below_50`` therefore comes from an exact count.
    """
    columns = columns or df.columns
    est = df.agg(*[F.approx_count_distinct(_present_value(df, c), rsd).alias(c)
                   for c in columns]).first()
    small = [c for c in columns if est[c] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(_present_value(df, c)).alias(c) for c in small]).first()
        exact = {c: row[c] for c in small}
    rows = [(c, int(exact.get(c, est[c])), bool(exact.get(c, est[c]) < 50)) for c in columns]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, n_distinct_est bigint, below_50 boolean")


def feature_profile(df: DataFrame) -> DataFrame:
    """Missing, infinite and distinct counts per column; constants flagged."""
    exprs, fields = [], {}
    for c in df.columns:
        floating = is_floating(df.schema[c].dataType)
        inf = (count_if(F.abs(F.col(c)) == F.lit(float("inf"))) if floating
               else F.lit(0).cast("bigint"))
        exprs += [count_if(missing(df, c)).alias(f"{c}__n_missing"),
                  inf.alias(f"{c}__n_infinite"),
                  F.count_distinct(_present_value(df, c)).alias(f"{c}__n_distinct")]
        fields[c] = ["n_missing", "n_infinite", "n_distinct"]
    exprs.append(F.count(F.lit(1)).alias("__rows"))
    agg = df.agg(*exprs)
    guarded = agg.select(
        F.when(F.col("__rows") > 0, F.lit(True))
        .otherwise(F.raise_error(F.lit("feature table is empty"))).alias("__ok"), "*")
    out = _per_column(guarded.filter("__ok"), fields)
    return out.withColumn("is_constant", F.col("n_distinct") <= 1)


def label_distribution(df: DataFrame, label: str = "y", low: float = 0.01,
                       high: float = 0.99) -> DataFrame:
    """Rows and share per label value, flagging bad labels and extreme rates."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    share = ratio(F.col("n"), total)
    flag = (F.when(~F.col(label).isin(0, 1) | F.col(label).isNull(), "bad_label")
            .when((F.col(label) == 1) & ((share < low) | (share > high)), "extreme_rate"))
    return counts.select(F.col(label).alias("y"), "n", share.alias("share"),
                         flag.cast("string").alias("flag"))


def feature_table_check(df: DataFrame) -> DataFrame:
    """Six gate rows (check, status, value) over the built feature table."""
    missing_cols = [c for c in REQUIRED_FEATURE_COLUMNS if c not in df.columns]
    cols = set(df.columns)
    exprs = [F.count(F.lit(1)).alias("rows")]
    exprs.append(F.count_distinct("y").alias("classes") if "y" in cols
                 else F.lit(0).alias("classes"))
    exprs.append(count_if(F.col("times_bought") < 0).alias("neg") if "times_bought" in cols
                 else F.lit(0).alias("neg"))
    exprs.append(count_if((F.col("user_prod_reorder_rate") < 0)
                          | (F.col("user_prod_reorder_rate") > 1)).alias("bad_rate")
                 if "user_prod_reorder_rate" in cols else F.lit(0).alias("bad_rate"))
    exprs.append(ratio(count_if(F.col("y") == 1), F.count(F.lit(1))).alias("pos_rate")
                 if "y" in cols else F.lit(None).cast("double").alias("pos_rate"))
    agg = df.agg(*exprs)

    def row(check, failed, value, level="error"):
        return F.struct(F.lit(check).alias("check"),
                        F.when(failed, F.lit(level)).otherwise(F.lit("pass")).alias("status"),
                        value.cast("double").alias("value"))

    pr = F.col("pos_rate")
    rows = F.array(
        row("required_columns", F.lit(bool(missing_cols)), F.lit(len(missing_cols))),
        row("non_empty", F.col("rows") == 0, F.col("rows")),
        row("two_classes", F.col("classes") != 2, F.col("classes")),
        row("times_bought_nonnegative", F.col("neg") > 0, F.col("neg")),
        row("reorder_rate_in_unit", F.col("bad_rate") > 0, F.col("bad_rate")),
        row("positive_rate", F.coalesce((pr < 0.1) | (pr > 0.9), F.lit(False)), pr, "warning"))
    return agg.select(F.inline(rows))


def training_set_check(df: DataFrame, min_rows: int = 100) -> DataFrame:
    """Enough rows and both classes to fit."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("y").alias("n_classes"))
    return agg.select("n_rows", "n_classes",
                      ((F.col("n_rows") >= min_rows) & (F.col("n_classes") == 2)).alias("passed"))


def approx_product_buyers(lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per product: exact lines and reorder rate, estimated distinct buyers.

    One aggregation by product with mergeable sketches: the line table is
    shuffled once as per-product partial aggregates, never as (user,
    product) pairs. A sketch has 2^lg_k slots and starts small, so the many
    rare products cost little. The estimate is clamped to [1, lines].
    """
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("prod_cnt"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("_est"),
        F.avg("reordered").alias("prod_avg_reorder_rate"))
    est = F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("prod_cnt")).cast("bigint")
    return agg.select("product_id", "prod_cnt", est.alias("prod_users_est"),
                      F.col("prod_avg_reorder_rate").cast("double"))
