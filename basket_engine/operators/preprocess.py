"""Column roles, user-grouped holdout, and fitted preprocessing.

Preprocessing is fitted on training rows only and stored as plain Spark ML
stages: the fitted constants (medians, means, scales, category order) are
written into one ``SQLTransformer`` statement, followed by a
``OneHotEncoder`` and a ``VectorAssembler``. A saved ``PipelineModel``
therefore loads anywhere without this package.

Numeric block: missing (NULL or NaN) filled with the exact median (or the mean
or the most frequent value), then centred and divided by the population standard deviation (1 for a constant
column). Categorical block: NULL filled with -1, categories sorted by value,
the smallest dropped, unseen values encoded as all zeros.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.functions.columns import is_floating
from basket_engine.functions.ordering import exact_medians, ordered_prefix_sums
from basket_engine.operators.profile import column_cardinality
from basket_engine.session import stored

ID_COLUMNS = ("user_id", "product_id")
LABEL = "y"
# Columns treated as categorical by name, whatever their cardinality.
NAMED_CATEGORICAL = ("aisle_id", "department_id", "user_prod_reorder_rate")
CATEGORICAL_LIMIT = 50
FILL_STRATEGIES = ("median", "mean", "most_frequent")


def feature_columns(df: DataFrame, label: str = LABEL, ids=ID_COLUMNS) -> list[str]:
    """Every column except the label and the identifiers."""
    cols = [c for c in df.columns if c != label and c not in ids]
    if not cols:
        raise ValueError("no feature columns left")
    return cols


def column_roles(df: DataFrame, label: str = LABEL, ids=ID_COLUMNS,
                 limit: int = CATEGORICAL_LIMIT, named=NAMED_CATEGORICAL) -> DataFrame:
    """(column_name, role, n_distinct) of every feature column."""
    cols = feature_columns(df, label, ids)
    card = column_cardinality(df, cols)
    floating = [c for c in cols if is_floating(df.schema[c].dataType)]
    role = (F.when(F.col("column_name").isin(list(named)), "categorical")
            .when(~F.col("column_name").isin(floating) & (F.col("n_distinct") < limit),
                  "categorical")
            .otherwise("numeric"))
    return card.select("column_name", role.alias("role"), "n_distinct")


def assign_roles(df: DataFrame, label: str = LABEL, ids=ID_COLUMNS,
                 limit: int = CATEGORICAL_LIMIT, named=NAMED_CATEGORICAL
                 ) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature columns, the same as
    :func:`column_roles`, counting distinct values only where the role
    depends on it: floating columns are numeric and named ones categorical
    whatever their counts, so their (large) distinct sets are never built.
    """
    cols = feature_columns(df, label, ids)
    floating = {c for c in cols if is_floating(df.schema[c].dataType)}
    need = [c for c in cols if c not in named and c not in floating]
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in need]).first() if need else {}
    categorical = [c for c in cols if c in named or (c in need and counts[c] < limit)]
    numeric = [c for c in cols if c not in categorical]
    return numeric, categorical


def roles_of(roles: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric and categorical column names (a bounded list, one per column)."""
    rows = roles.collect()
    numeric = [r.column_name for r in rows if r.role == "numeric"]
    categorical = [r.column_name for r in rows if r.role == "categorical"]
    return numeric, categorical


def _numeric_long(df: DataFrame, numeric: list[str]) -> DataFrame:
    """(column_name, value) of every present numeric value."""
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in numeric])))
    return long.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def numeric_medians(df: DataFrame, numeric: list[str]) -> DataFrame:
    """(column_name, median, n_filled): exact median and missing count."""
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in numeric], "column_name string")
    med = exact_medians(_numeric_long(df, numeric))
    miss = df.agg(*[F.sum(F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), 1)
                           .otherwise(0)).alias(c) for c in numeric])
    n_filled = miss.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("n_filled"))
        for c in numeric])))
    # Without a median (column entirely missing) the fill replaces nothing.
    return (names.join(med, "column_name", "left").join(n_filled, "column_name", "left")
            .select("column_name", "median",
                    F.when(F.col("median").isNull(), F.lit(0).cast("bigint"))
                    .otherwise(F.col("n_filled")).alias("n_filled")))


def numeric_means_and_modes(df: DataFrame, numeric: list[str]) -> DataFrame:
    """(column_name, strategy, fill_value, n_filled) for the strategies ``mean``
    and ``most_frequent`` (of equally frequent values the smallest).

    One pass collapses all columns to their distinct values; both fills come
    out of those counts.
    """
    names = df.sparkSession.createDataFrame([(c,) for c in numeric], "column_name string")
    counts = (_numeric_long(df, numeric).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("n")))
    fills = counts.groupBy("column_name").agg(
        (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
        (-F.max(F.struct("n", (-F.col("value")).alias("value")))["value"]).alias("most_frequent"),
        F.sum("n").alias("present"))
    strategies = F.array(*[F.struct(F.lit(s).alias("strategy"), F.col(s).alias("fill_value"))
                           for s in ("mean", "most_frequent")])
    n_rows = df.select(F.count(F.lit(1))).scalar()
    # Without a fill (column entirely missing) nothing is replaced.
    return (names.join(fills, "column_name", "left")
            .select("column_name", F.inline(strategies),
                    F.coalesce(n_rows - F.col("present"), F.lit(0)).cast("bigint").alias("n_filled")))


def numeric_fills(df: DataFrame, numeric: list[str], strategy: str = "median") -> dict[str, float]:
    """The value that fills the gaps of each numeric column; None where all is missing."""
    if strategy not in FILL_STRATEGIES:
        raise ValueError(f"unknown fill strategy {strategy!r}, not one of {', '.join(FILL_STRATEGIES)}")
    if strategy == "median":
        rows = numeric_medians(df, numeric).withColumnRenamed("median", "fill_value")
    else:
        rows = numeric_means_and_modes(df, numeric).filter(F.col("strategy") == strategy)
    return {r.column_name: _finite(r.fill_value) for r in rows.collect()}


def approx_numeric_medians(df: DataFrame, numeric: list[str],
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate medians (rank error at most n / accuracy), exact fill counts."""
    agg = df.agg(*[F.percentile_approx(F.when(~F.isnan(F.col(c).cast("double")),
                                              F.col(c).cast("double")), 0.5, accuracy)
                   .alias(f"{c}__m") for c in numeric],
                 *[F.sum(F.when(F.col(c).isNull() | F.isnan(F.col(c).cast("double")), 1)
                         .otherwise(0)).cast("bigint").alias(f"{c}__f") for c in numeric])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__m").alias("median_est"),
                 F.when(F.col(f"{c}__m").isNull(), F.lit(0))
                 .otherwise(F.coalesce(F.col(f"{c}__f"), F.lit(0))).cast("bigint")
                 .alias("n_filled"))
        for c in numeric])))


def _filled(c: str, fill: float) -> F.Column:
    v = F.col(c).cast("double")
    return F.coalesce(F.nanvl(v, F.lit(None).cast("double")), F.lit(float(fill)))


def scaling(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """(column_name, mean, scale) of filled columns; scale is the
    population standard deviation, or 1 when it is 0."""
    cols = [c for c, m in fills.items() if m is not None]
    agg = df.agg(*[F.avg(_filled(c, fills[c])).alias(f"{c}__mean") for c in cols],
                 *[F.stddev_pop(_filled(c, fills[c])).alias(f"{c}__sd") for c in cols])
    out = agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__sd").alias("sd")) for c in cols])))
    return out.select("column_name", "mean",
                      F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"))


def _categorical_value(c: str) -> F.Column:
    return F.coalesce(F.col(c).cast("double"), F.lit(-1.0))


def category_counts(df: DataFrame, categorical: list[str]) -> DataFrame:
    """(column_name, category, n_rows, slot) of the one-hot vocabularies.

    Categorical columns hold few values by construction, so the per-column
    window over the distinct categories is small.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _categorical_value(c).alias("category"))
        for c in categorical])))
    counts = long.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy("column_name").orderBy("category")
    pos = F.row_number().over(w)
    return counts.select("column_name", "category", "n_rows",
                         F.when(pos > 1, pos - 2).cast("int").alias("slot"))


@dataclass
class FittedPreprocessing:
    """Fitted constants of the numeric and categorical blocks."""

    fills: dict[str, float]
    means: dict[str, float]
    scales: dict[str, float]
    vocab: dict[str, list[float]]
    numeric: list[str] = field(default_factory=list)
    categorical: list[str] = field(default_factory=list)

    @property
    def encoded(self) -> list[str]:
        """Categorical columns with at least two categories (others add nothing)."""
        return [c for c in self.categorical if len(self.vocab.get(c, [])) >= 2]

    @property
    def width(self) -> int:
        return len(self.scaled) + sum(len(self.vocab[c]) - 1 for c in self.encoded)

    @property
    def scaled(self) -> list[str]:
        return [c for c in self.numeric if self.fills.get(c) is not None]

    def statement(self) -> str:
        """The SQL of the fitted transform, constants inlined."""
        parts = ["*"]
        for c in self.scaled:
            parts.append(
                f"(coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST(NULL AS DOUBLE)), "
                f"{self.fills[c]!r}) - {self.means[c]!r}) / {self.scales[c]!r} AS `{c}__num`")
        for c in self.encoded:
            # Looked up in a list: a branch per category grows too long to be compiled.
            known = ", ".join(f"{v!r}D" for v in self.vocab[c][1:])
            parts.append(f"CAST(coalesce(nullif(array_position(array({known}), "
                         f"coalesce(CAST(`{c}` AS DOUBLE), -1D)), 0) - 1, "
                         f"{len(self.vocab[c]) - 1}) AS DOUBLE) AS `{c}__idx`")
        return "SELECT " + ", ".join(parts) + " FROM __THIS__"

    def coding(self) -> SQLTransformer:
        """The stage that adds scaled numbers and category codes to rows."""
        return SQLTransformer(statement=self.statement())

    def stages(self, features_col: str = "features") -> list:
        stages = [self.coding()]
        inputs = [f"{c}__num" for c in self.scaled]
        if self.encoded:
            stages.append(OneHotEncoder(inputCols=[f"{c}__idx" for c in self.encoded],
                                        outputCols=[f"{c}__oh" for c in self.encoded],
                                        dropLast=True, handleInvalid="error"))
            inputs += [f"{c}__oh" for c in self.encoded]
        stages.append(VectorAssembler(inputCols=inputs, outputCol=features_col))
        return stages


def _finite(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def fit_preprocessing(train: DataFrame, numeric: list[str], categorical: list[str],
                      fill: str = "median") -> FittedPreprocessing:
    """Fit numeric fills, scaling and vocabularies on training rows.

    Only per-column constants reach the driver: one number per numeric
    column and the (small) sorted category list of each categorical column.
    """
    fills: dict[str, float] = {}
    means: dict[str, float] = {}
    scales: dict[str, float] = {}
    if numeric:
        fills = numeric_fills(train, numeric, fill)
        for r in scaling(train, fills).collect():
            means[r.column_name] = float(r.mean)
            scales[r.column_name] = float(r.scale)
    vocab: dict[str, list[float]] = {c: [] for c in categorical}
    if categorical:
        for r in category_counts(train, categorical).orderBy("column_name", "category").collect():
            vocab[r.column_name].append(float(r.category))
    return FittedPreprocessing(fills, means, scales, vocab, list(numeric), list(categorical))


def preprocessing_pipeline(fitted: FittedPreprocessing, classifier=None) -> Pipeline:
    """Fitted preprocessing stages, then the classifier if given."""
    stages = fitted.stages()
    if classifier is not None:
        stages.append(classifier)
    return Pipeline(stages=stages)


def user_group_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     group: str = "user_id") -> DataFrame:
    """(user_id, side): exactly ceil(test_size x users) whole users are
    'valid', the rest 'train'.

    Users are ordered by a seeded 64-bit hash of their id (ties by id), so
    the choice depends only on the seed and the ids, never on partitioning,
    and the rank is computed with bucketed prefix sums (no single-task
    window).
    """
    if not 0 < test_size < 1:
        raise ValueError("test_size must be strictly between 0 and 1")
    users = stored(df.select(group).distinct())
    n_users = users.select(F.count(F.lit(1))).scalar()
    n_valid = F.ceil(F.lit(float(test_size)) * n_users.cast("double"))
    hashed = users.select(group, F.xxhash64(F.lit(int(seed)), F.col(group)).alias("_h"),
                          F.lit(1).alias("_one"))
    ranked = ordered_prefix_sums(hashed, "_h", ["_one"], tie_break=[group])
    return ranked.select(F.col(group).alias(group),
                         F.when(F.col("cum__one") <= n_valid, "valid").otherwise("train")
                         .alias("side"))


def with_side(df: DataFrame, split: DataFrame, group: str = "user_id") -> DataFrame:
    return df.join(split, group, "inner")


def split_summary(sided: DataFrame) -> DataFrame:
    """Rows, users and positive rate on each side."""
    return sided.groupBy("side").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.count_distinct("user_id").alias("n_users"),
                                     F.avg(F.col("y").cast("double")).alias("positive_rate"))


def split_overlap(sided: DataFrame) -> DataFrame:
    """Users per side and users on both sides; fails when any is on both."""
    per_user = sided.groupBy("user_id").agg(
        F.max((F.col("side") == "train").cast("int")).alias("t"),
        F.max((F.col("side") == "valid").cast("int")).alias("v"))
    agg = per_user.agg(F.sum("t").cast("bigint").alias("n_train_users"),
                       F.sum("v").cast("bigint").alias("n_valid_users"),
                       F.sum(F.col("t") * F.col("v")).cast("bigint").alias("n_users_both"))
    guard = F.when(F.col("n_users_both") > 0,
                   F.raise_error(F.lit("users appear on both sides of the split")))
    return agg.select(F.coalesce(F.col("n_train_users"), F.lit(0)).alias("n_train_users"),
                      F.coalesce(F.col("n_valid_users"), F.lit(0)).alias("n_valid_users"),
                      F.coalesce(guard.cast("bigint"), F.col("n_users_both"), F.lit(0))
                      .alias("n_users_both"))


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(y, n, weight) with weight = rows / (2 x class rows)."""
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col(label).alias("y"), "n",
                         (total.cast("double") / (2.0 * F.col("n").cast("double")))
                         .alias("weight"))


def with_balanced_weights(df: DataFrame, label: str = LABEL,
                          weight_col: str = "weight") -> DataFrame:
    """Attach the balanced class weight to every row (two-row broadcast)."""
    w = balanced_weights(df, label).select(F.col("y").alias(label),
                                           F.col("weight").alias(weight_col))
    return df.join(F.broadcast(w), label, "inner")


def split_drift(sided: DataFrame, numeric: list[str]) -> DataFrame:
    """Per numeric feature: mean and missing percentage on each side of the
    holdout, and the gap between the side means in units of the overall
    population standard deviation (NULL for a constant column). The rows are
    read once, for both sides and the whole; a large gap flags a holdout that is not like the
    training side."""
    def value(c):
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    measured = sided.rollup("side").agg(
        F.grouping("side").alias("_whole"),
        *[F.avg(value(c)).alias(f"{c}__mean") for c in numeric],
        *[(F.avg(F.when(value(c).isNull(), 1.0).otherwise(0.0)) * 100.0).alias(f"{c}__miss")
          for c in numeric],
        *[F.stddev_pop(value(c)).alias(f"{c}__sd") for c in numeric])
    long = measured.select("side", "_whole", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__miss").alias("missing_pct"), F.col(f"{c}__sd").alias("sd"))
        for c in numeric])))

    def on(side, what):
        return F.max(F.when(F.col("side") == side, F.col(what)))

    wide = long.groupBy("column_name").agg(
        on("train", "mean").alias("train_mean"), on("valid", "mean").alias("valid_mean"),
        on("train", "missing_pct").alias("train_missing_pct"),
        on("valid", "missing_pct").alias("valid_missing_pct"),
        F.max(F.when(F.col("_whole") == 1, F.col("sd"))).alias("sd"))
    return wide.select(
        "column_name", "train_mean", "valid_mean",
        F.when(F.col("sd") > 0, (F.col("valid_mean") - F.col("train_mean")) / F.col("sd"))
        .alias("std_mean_gap"), "train_missing_pct", "valid_missing_pct")
