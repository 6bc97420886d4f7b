"""Feature-table profiling, column roles, preprocessing fits and the split.

All queries start from the labelled feature table built from the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from basket_engine.operators import preprocess as pp
from basket_engine.operators import profile as pf
from basket_engine.operators.features import purchase_lines
from basket_engine.plans.features import feature_table_build, labelled_history
from basket_engine.session import ensure_checkpoint_dir, stored
from basket_engine.sources.tables import read_tables

SPLIT_SEED = 42
TEST_SIZE = 0.2


def _features(spark, data_dir):
    return feature_table_build(spark, data_dir)


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value, with flags for bad labels and an extreme positive rate."""
    return pf.label_distribution(_features(spark, data_dir))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, infinite and distinct counts of every feature column; constants flagged, not dropped."""
    return pf.feature_profile(_features(spark, data_dir))


def feature_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six gate checks of the built feature table."""
    return pf.feature_table_check(_features(spark, data_dir))


def training_set_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the feature rows are enough to fit: 100 rows and two classes."""
    return pf.training_set_check(_features(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-missing values of every feature-table column."""
    return pf.column_cardinality(_features(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values per column, exact under 150 and exactly classed against 50."""
    return pf.approx_column_cardinality(_features(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical or numeric role of every feature column, with its distinct count."""
    return pp.column_roles(_features(spark, data_dir))


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: exact lines and reorder rate, sketched distinct buyers."""
    t = read_tables(spark, data_dir, ("shop_orders", "order_products__prior"))
    return pf.approx_product_buyers(purchase_lines(t["shop_orders"], t["order_products__prior"]))


def _numeric(features):
    return pp.assign_roles(features)[0]


def impute_numeric_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of every numeric feature column, the value that fills its gaps."""
    f = _features(spark, data_dir)
    return pp.numeric_medians(f, _numeric(f))


def impute_numeric_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and most frequent value of every numeric feature column, the other fills for its gaps."""
    f = _features(spark, data_dir)
    return pp.numeric_means_and_modes(f, _numeric(f))


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median of every numeric feature column (rank error at most 1/10,000)."""
    f = _features(spark, data_dir)
    return pp.approx_numeric_medians(f, _numeric(f))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population standard deviation of every median-filled numeric column."""
    f = _features(spark, data_dir)
    medians = {r.column_name: r.median for r in pp.numeric_medians(f, _numeric(f)).collect()}
    return pp.scaling(f, medians)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-hot vocabulary of every categorical column: categories, counts and slots."""
    f = _features(spark, data_dir)
    _, categorical = pp.assign_roles(f)
    return pp.category_counts(f, categorical)


def user_group_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side of every labelled shopper in the seeded, user-grouped 80/20 holdout."""
    ensure_checkpoint_dir(spark)
    users = labelled_history(spark, data_dir).select("user_id").distinct().checkpoint()
    return pp.user_group_split(users, TEST_SIZE, SPLIT_SEED)


def _sided(spark, data_dir):
    f = _features(spark, data_dir)
    return pp.with_side(f, pp.user_group_split(f, TEST_SIZE, SPLIT_SEED))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, shoppers and positive rate on each side of the holdout."""
    return pp.split_summary(_sided(spark, data_dir))


def split_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers per side and on both sides (which fails the job)."""
    return pp.split_overlap(_sided(spark, data_dir))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights: rows over twice the class size."""
    return pp.balanced_weights(_features(spark, data_dir))


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input vectors of every feature row, preprocessing fitted on the
    training side of the user split: (user_id, product_id, y, features)."""
    sided = stored(_sided(spark, data_dir))  # read by every step of the fit
    f = sided.drop("side")
    numeric, categorical = pp.assign_roles(f)
    fitted = pp.fit_preprocessing(sided.filter(F.col("side") == "train").drop("side"),
                                  numeric, categorical)
    model = pp.preprocessing_pipeline(fitted).fit(sided.filter(F.col("side") == "train"))
    return model.transform(f).select("user_id", "product_id", "y",
                                     vector_to_array("features").alias("features"))


def feature_drift_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and missing rate of every numeric feature on both sides of the
    holdout, with the standardized gap between the side means."""
    f = _features(spark, data_dir)
    numeric, _ = pp.assign_roles(f)
    return pp.split_drift(pp.with_side(f, pp.user_group_split(f, TEST_SIZE, SPLIT_SEED)), numeric)
