"""Input checks as queries: contracts, quality suite and leakage.

Contract checks always see whole tables; the quick pre-flight variant
(:func:`bounded_head_checks`) is the only one restricted to a head, and it
says so in its name.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from basket_engine.operators import contracts as c
from basket_engine.operators import quality as qc
from basket_engine.session import ensure_checkpoint_dir, work_dir
from basket_engine.sources.tables import INPUT_TABLES, read_tables

log = logging.getLogger(__name__)


def _inputs(spark, data_dir, names=INPUT_TABLES):
    # Contract checks read the stored schema as it is, so type drift shows.
    return read_tables(spark, data_dir, names, declared=False)


def _per_table(tables, fn):
    parts = [fn(df, c.get_contract(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failing contract check of the six inputs with its row count."""
    return c.validate_tables(_inputs(spark, data_dir))


def bounded_head_checks(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The contract checks on the first ``n`` rows of each table (ordered by
    all columns, NULLs first): a quick pre-flight, not a full validation."""
    heads = {name: c.head_rows(df, n) for name, df in _inputs(spark, data_dir).items()}
    return c.validate_tables(heads)


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared versus stored type of every contract column (and any extra column), with the count of values that do not convert without loss."""
    return _per_table(_inputs(spark, data_dir), c.schema_conformance)


def not_null_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs of every contract column, and rows whose value repeats in the single-column keys."""
    return _per_table(_inputs(spark, data_dir), c.not_null_unique)


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values under or over the inclusive numeric bounds, and the observed extremes, per bounded column."""
    return _per_table(_inputs(spark, data_dir), c.range_report)


def membership_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every disallowed value of eval_set and reordered with the number of rows carrying it."""
    names = ("shop_orders", "order_products__prior", "order_products__train")
    return _per_table(_inputs(spark, data_dir, names), c.membership_report)


def length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name lengths (in characters) outside their bounds, and the shortest and longest name."""
    names = ("products", "aisles", "departments")
    return _per_table(_inputs(spark, data_dir, names), c.length_report)


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract column's declared type, nullability and uniqueness beside its missing and failing row counts."""
    return _per_table(_inputs(spark, data_dir), c.contract_report)


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each input's row count against its expected range, graded too small (high) or too large (medium)."""
    return qc.row_count_check(_inputs(spark, data_dir))


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows sharing a key value per input (every member of a group), flagged above five percent."""
    return qc.duplicate_key_check(_inputs(spark, data_dir))


def duplicate_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra copies of whole rows per input, the re-delivered lines; reported, never a violation."""
    return qc.duplicate_row_check(_inputs(spark, data_dir))


def null_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value rate of every input column against its limit, plus each table's mean rate."""
    return qc.null_rate_check(_inputs(spark, data_dir))


def high_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input columns more than ten percent missing, worst first."""
    return qc.high_null_columns(_inputs(spark, data_dir), 10.0)


def order_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers whose order numbers do not run from 1 to their order count, and their share."""
    return qc.order_sequence_check(_inputs(spark, data_dir, ("shop_orders",))["shop_orders"])


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products whose aisle or department has no row: reported figures, not violations."""
    t = _inputs(spark, data_dir, ("products", "aisles", "departments"))
    return qc.catalog_orphans(t["products"], t["aisles"], t["departments"])


def order_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose order is unknown, per line table; the target lines graded at one percent."""
    t = _inputs(spark, data_dir, ("shop_orders", "order_products__prior",
                                  "order_products__train"))
    return qc.order_orphans(t["shop_orders"], t["order_products__prior"],
                            t["order_products__train"])


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders in both the history and target sets, and lines filed under the other set: three counts, all reported."""
    t = _inputs(spark, data_dir, ("shop_orders", "order_products__prior",
                                  "order_products__train"))
    return qc.leakage_check(t["shop_orders"], t["order_products__prior"],
                            t["order_products__train"])


def data_quality_report(spark: SparkSession, data_dir: str,
                        report_path: str | None = None) -> DataFrame:
    """The advisory quality suite: every violation with its severity.

    The violations and the summary are also written as one JSON document at
    ``report_path``, by default in the session's work folder. A failing verdict only warns; it never stops a build.
    """
    tables = _inputs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    violations = qc.quality_violations(spark, tables).checkpoint()  # read by summary and report
    summary = qc.quality_summary(violations, len(tables)).first()
    if summary["status"] == "fail":
        log.warning("data quality verdict: fail (%d high, %d medium)",
                    summary["n_high"], summary["n_medium"])
    write_quality_report(spark, violations, summary.asDict(),
                         report_path or work_dir(spark, f"quality/{uuid.uuid4().hex[:12]}"))
    return violations


def write_quality_report(spark: SparkSession, violations: DataFrame, summary: dict,
                         path: str) -> None:
    """One JSON document: the summary and the (small) list of violations."""
    doc = {"summary": summary, "violations": [r.asDict() for r in violations.collect()]}
    spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the quality suite's violations by severity and the pass/fail verdict."""
    tables = _inputs(spark, data_dir)
    return qc.quality_summary(qc.quality_violations(spark, tables), len(tables))
