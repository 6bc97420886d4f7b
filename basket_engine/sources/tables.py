"""Readers for the six grocery input tables and the run-metrics table.

Every reader takes the folder that holds the tables as an argument. Inputs
are checked for existence before any Spark work starts, so a missing file
fails fast instead of half-way through a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basket_engine.sources.sinks import path_exists

LONG, DOUBLE, STRING = T.LongType(), T.DoubleType(), T.StringType()

# Declared schemas of the inputs (column order is the stored order).
SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": T.StructType([
        T.StructField("order_id", LONG),
        T.StructField("user_id", LONG),
        T.StructField("eval_set", STRING),
        T.StructField("order_number", LONG),
        T.StructField("order_dow", LONG),
        T.StructField("order_hour_of_day", LONG),
        T.StructField("days_since_prior_order", DOUBLE),
    ]),
    "order_products__prior": T.StructType([
        T.StructField("order_id", LONG),
        T.StructField("product_id", LONG),
        T.StructField("add_to_cart_order", LONG),
        T.StructField("reordered", LONG),
    ]),
    "order_products__train": T.StructType([
        T.StructField("order_id", LONG),
        T.StructField("product_id", LONG),
        T.StructField("add_to_cart_order", LONG),
        T.StructField("reordered", LONG),
    ]),
    "products": T.StructType([
        T.StructField("product_id", LONG),
        T.StructField("product_name", STRING),
        T.StructField("aisle_id", LONG),
        T.StructField("department_id", LONG),
    ]),
    "aisles": T.StructType([
        T.StructField("aisle_id", LONG),
        T.StructField("aisle", STRING),
    ]),
    "departments": T.StructType([
        T.StructField("department_id", LONG),
        T.StructField("department", STRING),
    ]),
    "run_metrics": T.StructType([
        T.StructField("file_name", STRING),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("body", STRING),
    ]),
}

INPUT_TABLES = ("shop_orders", "order_products__prior", "order_products__train",
                "products", "aisles", "departments")
BUILD_TABLES = ("shop_orders", "order_products__prior", "order_products__train", "products")


class MissingInputError(FileNotFoundError):
    """Raised before any work when an input table is absent."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_inputs(spark: SparkSession, data_dir: str, names) -> None:
    """Fail with one error naming every missing input, before any job runs."""
    missing = [n for n in names if not path_exists(spark, table_path(data_dir, n))]
    if missing:
        raise MissingInputError(f"missing input tables in {data_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the stored columns are read under the
    declared schema so types are fixed regardless of the file's own metadata."""
    require_inputs(spark, data_dir, [name])
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=INPUT_TABLES,
                declared: bool = True) -> dict[str, DataFrame]:
    """Check all inputs exist, then return lazy DataFrames keyed by name."""
    require_inputs(spark, data_dir, names)
    return {n: read_table(spark, data_dir, n, declared) for n in names}


class MissingColumnError(ValueError):
    """A stored table lacks a column its reader requires."""


def read_features(spark: SparkSession, path: str, required=("y", "user_id")) -> DataFrame:
    """Load a written feature table; fail when a required column is absent."""
    if not path_exists(spark, path):
        raise MissingInputError(f"no feature table at {path}")
    df = spark.read.parquet(path)
    absent = [c for c in required if c not in df.columns]
    if absent:
        raise MissingColumnError(f"feature table lacks {', '.join(absent)}")
    return df
