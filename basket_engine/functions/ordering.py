"""Running totals in a global order without a single-task window.

``ordered_prefix_sums`` adds, to every row, the sum of some columns over all
rows that come before it (and itself) in a given order, optionally per group.
It works in two levels so that no task sees more than one bucket:

1. approximate quantiles of the order column cut each group into at least
   128, and twice as many as there are shuffle partitions, order-preserving
   buckets (the cut table has at most groups x buckets values; it is broadcast).
   A row is compared with every so-manieth cut first and then only with those
   in between, so its cost grows with the square root of the buckets;
2. each bucket is totalled, and the small table of bucket totals is
   prefix-summed per group;
3. a window partitioned by (group, bucket) adds the running part inside the
   bucket to the bucket's offset.

Exact medians, the user holdout and the exact ranking metrics all use it.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.session import stored

MIN_BUCKETS = 128


def _bucket_count(df: DataFrame) -> int:
    """Buckets follow the shuffle partitions, which are set to suit the data."""
    return max(MIN_BUCKETS, 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_prefix_sums(df: DataFrame, order_col: str, sum_cols, group_cols=(),
                        tie_break=(), n_buckets: int | None = None,
                        prefix: str = "cum_") -> DataFrame:
    """Return ``df`` with ``<prefix><c>`` = running sum of ``c`` in ascending
    (order_col, *tie_break) order within each group, current row included.

    ``group_cols`` must have a bounded number of distinct values (one row of
    cut points per group is broadcast).
    """
    group_cols, tie_break, sum_cols = list(group_cols), list(tie_break), list(sum_cols)
    n_buckets = n_buckets or _bucket_count(df)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    pct = F.percentile_approx(F.col(order_col).cast("double"), probs, max(10_000, 20 * n_buckets))
    # One row per group, a bounded table: written out once and broadcast.
    stride = isqrt(n_buckets) + 1
    cuts = df.groupBy(*group_cols).agg(F.coalesce(pct, F.array().cast("array<double>")).alias("_cuts"))
    cuts = cuts.withColumn("_coarse", F.filter("_cuts", lambda x, i: i % stride == stride - 1))
    joined = (df.join(F.broadcast(cuts), group_cols, "inner") if group_cols
              else df.crossJoin(F.broadcast(cuts)))  # a single row
    # Bucket = number of cut points at or below the value: order-preserving.
    value = F.col(order_col).cast("double")
    below = lambda found: F.size(F.filter(found, lambda x: x <= value))
    bucketed = (joined.withColumn("_past", below(F.col("_coarse")) * stride)
                .withColumn("_bk", F.col("_past") + below(F.slice("_cuts", F.col("_past") + 1, stride)))
                .drop("_cuts", "_coarse", "_past"))
    keys = group_cols + ["_bk"]
    totals = bucketed.groupBy(*keys).agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.partitionBy(*group_cols).orderBy("_bk").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0))
                                     .alias(f"_o_{c}") for c in sum_cols])
    inside = (Window.partitionBy(*keys).orderBy(order_col, *tie_break)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = bucketed.join(F.broadcast(offsets), keys, "inner")
    return out.select(*df.columns, *[(F.col(f"_o_{c}") + F.sum(c).over(inside))
                                     .alias(f"{prefix}{c}") for c in sum_cols])


def exact_medians(long: DataFrame, group_col: str = "column_name",
                  value_col: str = "value", n_buckets: int | None = None) -> DataFrame:
    """Exact median of ``value_col`` per group of a long table (NULLs and
    NaN must already be removed): the middle value, or the mean of the two
    middle values for an even count.

    Values are collapsed to (group, value, count) first and stored, since they are
    read several times, then ranked with :func:`ordered_prefix_sums`; nothing holds
    a whole group in memory.
    """
    hist = stored(long.groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("n")))
    cum = ordered_prefix_sums(hist, value_col, ["n"], group_cols=[group_col],
                              n_buckets=n_buckets)
    sizes = hist.groupBy(group_col).agg(F.sum("n").alias("_total"))
    with_total = cum.join(F.broadcast(sizes), group_col, "inner")
    # 1-based ranks of the lower and upper middle values.
    lo_rank = (F.col("_total") + 1) / 2
    hi_rank = F.col("_total") / 2 + 1
    lo_rank = F.floor(lo_rank)
    hi_rank = F.floor(hi_rank)
    first = F.col("cum_n") - F.col("n") + 1
    covers_lo = (first <= lo_rank) & (F.col("cum_n") >= lo_rank)
    covers_hi = (first <= hi_rank) & (F.col("cum_n") >= hi_rank)
    picked = with_total.select(group_col,
                               F.when(covers_lo, F.col(value_col)).alias("_lo"),
                               F.when(covers_hi, F.col(value_col)).alias("_hi"))
    return (picked.groupBy(group_col)
            .agg(((F.max("_lo").cast("double") + F.max("_hi").cast("double")) / 2.0)
                 .alias("median")))
