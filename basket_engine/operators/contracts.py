"""Column contracts of the six inputs and the checks that enforce them.

A contract lists, per column, the declared type, nullability, uniqueness,
numeric bounds, allowed values and string-length bounds. All row-level
checks of one table run as ONE wide aggregate (a ``count_if`` per check);
each unique key adds one grouped count. Results are long tables of
(table_name, column_name, check_name, n_failed), so they union across
tables and feed reports without collecting rows.

Semantics: a NULL fails only ``not_null``; NaN counts as missing in a double
column and is allowed where NULL is; for ``unique``, every row whose value
repeats is counted; bounds are inclusive unless written as ``gt``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basket_engine.functions.columns import count_if

CHECKS = ("missing_column", "extra_column", "type", "not_null", "unique", "range",
          "allowed_values", "length")

RESULT_SCHEMA = "table_name string, column_name string, check_name string, n_failed bigint"


@dataclass(frozen=True)
class ColumnContract:
    name: str
    dtype: str
    nullable: bool = False
    unique: bool = False
    gt: float | None = None
    ge: float | None = None
    le: float | None = None
    allowed: tuple | None = None
    min_len: int | None = None
    max_len: int | None = None

    @property
    def bounded(self) -> bool:
        return self.gt is not None or self.ge is not None or self.le is not None


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnContract, ...] = field(default_factory=tuple)

    def column(self, name: str) -> ColumnContract | None:
        return next((c for c in self.columns if c.name == name), None)


def _id(name, unique=False):
    return ColumnContract(name, "bigint", unique=unique, gt=0)


# The six input contracts: ids > 0, ordinals and counts within their ranges,
# eval_set and reordered from fixed sets, names within length bounds.
CONTRACTS: dict[str, TableContract] = {
    "shop_orders": TableContract("shop_orders", (
        _id("order_id", unique=True),
        _id("user_id"),
        ColumnContract("eval_set", "string", allowed=("prior", "train", "test")),
        ColumnContract("order_number", "bigint", ge=1, le=100),
        ColumnContract("order_dow", "bigint", ge=0, le=6),
        ColumnContract("order_hour_of_day", "bigint", ge=0, le=23),
        ColumnContract("days_since_prior_order", "double", nullable=True, ge=0, le=30),
    )),
    "products": TableContract("products", (
        _id("product_id", unique=True),
        ColumnContract("product_name", "string", min_len=1, max_len=200),
        _id("aisle_id"),
        _id("department_id"),
    )),
    "aisles": TableContract("aisles", (
        _id("aisle_id", unique=True),
        ColumnContract("aisle", "string", min_len=1, max_len=100),
    )),
    "departments": TableContract("departments", (
        _id("department_id", unique=True),
        ColumnContract("department", "string", min_len=1, max_len=50),
    )),
    "order_products__prior": TableContract("order_products__prior", (
        _id("order_id"),
        _id("product_id"),
        ColumnContract("add_to_cart_order", "bigint", ge=1, le=80),
        ColumnContract("reordered", "bigint", allowed=(0, 1)),
    )),
    "order_products__train": TableContract("order_products__train", (
        _id("order_id"),
        _id("product_id"),
        ColumnContract("add_to_cart_order", "bigint", ge=1, le=80),
        ColumnContract("reordered", "bigint", allowed=(0, 1)),
    )),
}


def get_contract(name: str) -> TableContract:
    if name not in CONTRACTS:
        raise KeyError(f"no contract named {name!r}")
    return CONTRACTS[name]


def _actual_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def _convertible_loss(src: Column, src_type: T.DataType, dtype: str) -> Column:
    """True where a non-null value cannot be converted to ``dtype`` without
    loss (a numeric value that changes on the round trip, text that is not
    a number)."""
    cast = src.try_cast(dtype)
    if isinstance(src_type, T.StringType) or dtype == "string":
        return src.isNotNull() & cast.isNull()
    back = cast.try_cast(src_type)
    return src.isNotNull() & (cast.isNull() | ~back.eqNullSafe(src))


def typed_value(df: DataFrame, col: ColumnContract) -> Column:
    """The column converted to its declared type (NULL where it cannot be)."""
    actual = df.schema[col.name].dataType
    c = F.col(col.name)
    return c if actual.simpleString() == col.dtype else c.try_cast(col.dtype)


def _present(v: Column, col: ColumnContract) -> Column:
    """Value is present: not NULL and, for doubles, not NaN."""
    return v.isNotNull() & ~F.isnan(v) if col.dtype == "double" else v.isNotNull()


def row_failures(df: DataFrame, col: ColumnContract) -> dict[str, Column]:
    """Per-row failure predicates of a present column (unique excluded)."""
    v = typed_value(df, col)
    raw = F.col(col.name)
    out: dict[str, Column] = {}
    actual = df.schema[col.name].dataType
    if actual.simpleString() != col.dtype:
        out["type"] = _convertible_loss(raw, actual, col.dtype)
    if not col.nullable:
        out["not_null"] = raw.isNull()
    present = _present(v, col)
    if col.bounded:
        out["range"] = present & ~_in_bounds(v, col)
    if col.allowed is not None:
        out["allowed_values"] = v.isNotNull() & ~v.isin(list(col.allowed))
    if col.min_len is not None or col.max_len is not None:
        n = F.length(v)
        bad = F.lit(False)
        if col.min_len is not None:
            bad = bad | (n < col.min_len)
        if col.max_len is not None:
            bad = bad | (n > col.max_len)
        out["length"] = v.isNotNull() & bad
    return out


def _in_bounds(v: Column, col: ColumnContract) -> Column:
    ok = F.lit(True)
    if col.gt is not None:
        ok = ok & (v > F.lit(col.gt))
    if col.ge is not None:
        ok = ok & (v >= F.lit(col.ge))
    if col.le is not None:
        ok = ok & (v <= F.lit(col.le))
    return ok


def below_lower(v: Column, col: ColumnContract) -> Column:
    if col.gt is not None:
        return v <= F.lit(col.gt)
    if col.ge is not None:
        return v < F.lit(col.ge)
    return F.lit(False)


def repeated_rows(df: DataFrame, column: str) -> DataFrame:
    """One row with the number of rows whose non-null value occurs more than
    once (every member of a repeated group). Partial aggregation collapses a
    hot value before the shuffle."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                      .cast("bigint").alias("n_failed"))


def _long(table: str, items: list[tuple[str, str, Column]], source: DataFrame) -> DataFrame:
    """Evaluate count expressions in one aggregate and return them as rows."""
    if not items:
        return source.sparkSession.createDataFrame([], RESULT_SCHEMA)
    wide = source.agg(*[count_if(pred).alias(f"c{i}") for i, (_, _, pred) in enumerate(items)])
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(k).alias("check_name"), F.col(f"c{i}").alias("n_failed"))
               for i, (c, k, _) in enumerate(items)]
    return wide.select(F.inline(F.array(*structs)))


def check_counts(df: DataFrame, contract: TableContract) -> DataFrame:
    """Every check of a table with its failing-row count, passing ones as 0.

    Column-level checks (missing_column, extra_column) count 1 when failed.
    """
    spark = df.sparkSession
    actual = _actual_types(df)
    col_rows = [(contract.name, c.name, "missing_column", 1)
                for c in contract.columns if c.name not in actual]
    col_rows += [(contract.name, name, "extra_column", 1)
                 for name in actual if contract.column(name) is None]
    parts = []
    if col_rows:
        parts.append(spark.createDataFrame(col_rows, RESULT_SCHEMA))
    present = [c for c in contract.columns if c.name in actual]
    items = [(c.name, k, pred) for c in present for k, pred in row_failures(df, c).items()]
    parts.append(_long(contract.name, items, df))
    for c in present:
        if c.unique:
            parts.append(repeated_rows(df, c.name).select(
                F.lit(contract.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                F.lit("unique").alias("check_name"), "n_failed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_table(df: DataFrame, contract: TableContract) -> DataFrame:
    """Failing checks only: one row per (table, column, check) with n_failed."""
    return check_counts(df, contract).filter(F.col("n_failed") > 0)


def validate_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Failing checks of every table that has a contract."""
    parts = [validate_table(df, get_contract(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def head_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows in ascending order of all columns, NULLs first.

    Each partition keeps only its own first n before the merge, so the cost
    is bounded by n per task, not by the table.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def schema_conformance(df: DataFrame, contract: TableContract) -> DataFrame:
    """Declared versus actual column types, with unconvertible value counts."""
    spark = df.sparkSession
    actual = _actual_types(df)
    rows, items = [], []
    for c in contract.columns:
        if c.name not in actual:
            rows.append((contract.name, c.name, c.dtype, None, None, "missing"))
        elif actual[c.name].simpleString() == c.dtype:
            rows.append((contract.name, c.name, c.dtype, c.dtype, 0, "ok"))
        else:
            items.append((c, actual[c.name]))
    for name, dt in actual.items():
        if contract.column(name) is None:
            rows.append((contract.name, name, None, dt.simpleString(), None, "unexpected"))
    schema = ("table_name string, column_name string, expected_type string, "
              "actual_type string, n_unconvertible bigint, status string")
    out = spark.createDataFrame(rows, schema)
    if items:
        wide = df.agg(*[count_if(_convertible_loss(F.col(c.name), dt, c.dtype)).alias(c.name)
                        for c, dt in items])
        mism = wide.select(F.inline(F.array(*[
            F.struct(F.lit(contract.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                     F.lit(c.dtype).alias("expected_type"),
                     F.lit(dt.simpleString()).alias("actual_type"),
                     F.col(c.name).alias("n_unconvertible")) for c, dt in items])))
        mism = mism.withColumn("status", F.when(F.col("n_unconvertible") > 0, "type_mismatch")
                               .otherwise("ok"))
        out = out.unionByName(mism)
    return out


def not_null_unique(df: DataFrame, contract: TableContract) -> DataFrame:
    """NULL count of every contract column and repeated-row count of keys."""
    present = [c for c in contract.columns if c.name in df.columns]
    wide = df.agg(*[count_if(F.col(c.name).isNull()).alias(c.name) for c in present])
    rows = wide.select(F.inline(F.array(*[
        F.struct(F.lit(contract.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                 F.col(c.name).alias("n_null")) for c in present])))
    rep = None
    for c in present:
        if c.unique:
            r = repeated_rows(df, c.name).select(F.lit(c.name).alias("column_name"),
                                                 F.col("n_failed").alias("n_repeated"))
            rep = r if rep is None else rep.unionByName(r)
    if rep is None:
        rows = rows.withColumn("n_repeated", F.lit(None).cast("bigint"))
    else:
        rows = rows.join(F.broadcast(rep), "column_name", "left")
    required = [c.name for c in present if not c.nullable]
    failed = ((F.col("column_name").isin(required) & (F.col("n_null") > 0))
              | F.coalesce(F.col("n_repeated") > 0, F.lit(False)))
    return rows.select("table_name", "column_name", "n_null", "n_repeated",
                       failed.alias("failed"))


def range_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """Out-of-bound counts and the observed extremes of bounded columns."""
    cols = [c for c in contract.columns if c.bounded and c.name in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, n_below bigint, n_above bigint, "
                "min_value double, max_value double")
    exprs = []
    for c in cols:
        v = typed_value(df, c).cast("double")
        present = _present(v, c)
        exprs += [count_if(present & below_lower(v, c)).alias(f"{c.name}__b"),
                  (count_if(present & (v > F.lit(c.le))) if c.le is not None
                   else F.lit(None).cast("bigint")).alias(f"{c.name}__a"),
                  F.min(F.when(present, v)).alias(f"{c.name}__min"),
                  F.max(F.when(present, v)).alias(f"{c.name}__max")]
    wide = df.agg(*exprs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(contract.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                 F.col(f"{c.name}__b").alias("n_below"), F.col(f"{c.name}__a").alias("n_above"),
                 F.col(f"{c.name}__min").alias("min_value"),
                 F.col(f"{c.name}__max").alias("max_value")) for c in cols])))


def membership_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """Every disallowed value of set-valued columns with its row count."""
    parts = []
    for c in contract.columns:
        if c.allowed is None or c.name not in df.columns:
            continue
        v = typed_value(df, c)
        parts.append(df.select(v.alias("v")).filter(F.col("v").isNotNull()
                                                     & ~F.col("v").isin(list(c.allowed)))
                     .groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(contract.name).alias("table_name"),
                             F.lit(c.name).alias("column_name"),
                             F.col("v").cast("string").alias("value"), "n"))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, value string, n bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def length_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows outside the length bounds of string columns, and the extremes."""
    cols = [c for c in contract.columns
            if (c.min_len is not None or c.max_len is not None) and c.name in df.columns]
    exprs = []
    for c in cols:
        n = F.length(typed_value(df, c))
        exprs += [count_if(n < c.min_len).alias(f"{c.name}__s"),
                  count_if(n > c.max_len).alias(f"{c.name}__l"),
                  F.min(n).alias(f"{c.name}__min"), F.max(n).alias(f"{c.name}__max")]
    wide = df.agg(*exprs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(contract.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                 F.col(f"{c.name}__s").alias("n_too_short"),
                 F.col(f"{c.name}__l").alias("n_too_long"),
                 F.col(f"{c.name}__min").cast("int").alias("min_length"),
                 F.col(f"{c.name}__max").cast("int").alias("max_length")) for c in cols])))


def contract_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """Each contract column's declared properties beside its measured
    missing rows and rows failing at least one of its checks.

    Repeated key values are flagged per row by joining the table to its own
    key counts (a shuffle join, split by adaptive execution if a key is hot).
    """
    present = [c for c in contract.columns if c.name in df.columns]
    flagged = df
    for c in present:
        if c.unique:
            counts = (df.filter(F.col(c.name).isNotNull()).groupBy(c.name)
                      .agg(F.count(F.lit(1)).alias(f"__n_{c.name}")))
            flagged = flagged.join(counts, c.name, "left")
    exprs = []
    for c in present:
        fails = [p for k, p in row_failures(df, c).items() if k != "type"]
        if c.unique:
            fails.append(F.coalesce(F.col(f"__n_{c.name}") > 1, F.lit(False)))
        any_fail = F.lit(False)
        for p in fails:
            any_fail = any_fail | F.coalesce(p, F.lit(False))
        exprs += [count_if(~_present(typed_value(df, c), c)).alias(f"{c.name}__m"),
                  count_if(any_fail).alias(f"{c.name}__f")]
    wide = flagged.agg(*exprs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(contract.name).alias("table_name"), F.lit(c.name).alias("column_name"),
                 F.lit(c.dtype).alias("data_type"), F.lit(c.nullable).alias("nullable"),
                 F.lit(c.unique).alias("is_unique"), F.col(f"{c.name}__m").alias("n_missing"),
                 F.col(f"{c.name}__f").alias("n_failing")) for c in present])))


def mark_failures(df: DataFrame, contract: TableContract) -> DataFrame:
    """Every row with ``failed_checks``: the value checks it fails, as
    ``column.check``, empty for a good row.

    Every row of a repeated key fails ``unique``. Only keys that repeat are
    joined back; the order of rows is not kept.
    """
    marked, failures = df, []
    for i, c in enumerate(c for c in contract.columns if c.name in df.columns):
        failures += [(f"{c.name}.{check}", failed) for check, failed in row_failures(df, c).items()
                     if check != "type"]
        if c.unique:
            repeated = (df.filter(F.col(c.name).isNotNull()).groupBy(c.name)
                        .agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                        .select(c.name, F.lit(True).alias(f"_repeated_{i}")))
            marked = marked.join(repeated, c.name, "left")
            failures.append((f"{c.name}.unique", F.col(f"_repeated_{i}")))
    return marked.select(*df.columns, F.array_compact(F.array(
        *[F.when(failed, F.lit(name)) for name, failed in failures])).alias("failed_checks"))


class ContractViolation(RuntimeError):
    """Raised by a gate when any contract check fails."""

    def __init__(self, failures: list):
        self.failures = failures
        lines = [f"{r['table_name']}.{r['column_name']} {r['check_name']}: {r['n_failed']}"
                 for r in failures]
        super().__init__("input contracts failed:\n" + "\n".join(lines))
