"""Column expressions shared by the operators.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for a floating column: what pandas would call missing."""
    c = F.col(name)
    if is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def not_nan(c: Column) -> Column:
    """The value with NaN turned into NULL, so aggregates skip it."""
    return F.when(~F.isnan(c), c)


def ratio(num: Column, den: Column, default: float | None = None) -> Column:
    """num / den as double; ``default`` (or NULL) when den is 0 or NULL."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(float(default)))


def pct(num: Column, den: Column) -> Column:
    """Percentage 0..100; NULL for an empty denominator."""
    return F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double"))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as bigint (0 on empty input)."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def formula_score(times_bought: str = "times_bought",
                  orders_since_last: str = "orders_since_last") -> Column:
    """A model-free score of how likely a pair is bought again:
    times_bought / (times_bought + orders_since_last + 1)."""
    tb = F.col(times_bought).cast("double")
    return tb / (tb + F.col(orders_since_last).cast("double") + F.lit(1.0))
