import json

import pytest
from pyspark.sql import functions as F

from basket_engine.operators import contracts as c
from basket_engine.plans import checks as q

CASES = [
    (q.input_validation, "contract_failures"),
    (q.row_count_check, "row_counts"),
    (q.duplicate_key_check, "duplicate_keys"),
    (q.duplicate_row_check, "duplicate_rows"),
    (q.null_rate_check, "null_rates"),
    (q.high_null_columns, "high_null_columns"),
    (q.order_sequence_check, "order_sequences"),
    (q.catalog_orphans, "catalog_orphans"),
    (q.order_orphans, "order_orphans"),
    (q.leakage_check, "leakage"),
    (q.data_quality_report, "quality_violations"),
    (q.quality_summary, "quality_summary"),
    (q.membership_check, "disallowed_values"),
    (q.length_check, "name_lengths"),
    (q.range_check, "numeric_ranges"),
    (q.not_null_unique_check, "nulls_and_repeats"),
]


def test_contract_checks_on_planted_defects(spark):
    # Made-up rows for the test: one of each defect.
    df = spark.createDataFrame(
        [(1, 1, "prior", 1, 0, 0, None), (1, 2, "Prior", 101, 7, 24, 31.0),
         (3, None, "test", 2, 6, 23, float("nan")), (4, -5, "train", 0, 0, 0, -1.0)],
        "order_id bigint, user_id bigint, eval_set string, order_number bigint, "
        "order_dow bigint, order_hour_of_day bigint, days_since_prior_order double")
    got = {(r.column_name, r.check_name): r.n_failed
           for r in c.validate_table(df, c.get_contract("shop_orders")).collect()}
    assert got == {("order_id", "unique"): 2, ("user_id", "not_null"): 1, ("user_id", "range"): 1,
                   ("eval_set", "allowed_values"): 1, ("order_number", "range"): 2,
                   ("order_dow", "range"): 1, ("order_hour_of_day", "range"): 1,
                   ("days_since_prior_order", "range"): 2}


def test_missing_and_extra_columns_and_types(spark):
    df = spark.createDataFrame([("1", "x", "extra")], "aisle_id string, aisle string, note string")
    got = {(r.column_name, r.check_name): r.n_failed
           for r in c.validate_table(df, c.get_contract("aisles")).collect()}
    assert got == {("note", "extra_column"): 1}
    df2 = spark.createDataFrame([("1",), ("x",)], "aisle_id string")
    got2 = {(r.column_name, r.check_name): r.n_failed
            for r in c.validate_table(df2, c.get_contract("aisles")).collect()}
    assert got2 == {("aisle", "missing_column"): 1, ("aisle_id", "type"): 1}
    conf = {r.column_name: (r.status, r.n_unconvertible)
            for r in c.schema_conformance(df2, c.get_contract("aisles")).collect()}
    assert conf == {"aisle_id": ("type_mismatch", 1), "aisle": ("missing", None)}


def test_unknown_contract_raises():
    with pytest.raises(KeyError):
        c.get_contract("nope")


def test_schema_conformance_all_ok(spark, sf0001):
    rows = q.schema_conformance(spark, sf0001).collect()
    assert len(rows) == 23 and {r.status for r in rows} == {"ok"}


def test_contract_report_counts_failing_rows(spark, odd):
    rep = {(r.table_name, r.column_name): r for r in q.contract_report(spark, odd).collect()}
    assert len(rep) == 23
    checks = q.input_validation(spark, odd)
    # A column's failing rows are at least its largest single check and at most their sum.
    per = checks.groupBy("table_name", "column_name").agg(F.max("n_failed").alias("mx"),
                                                          F.sum("n_failed").alias("sm")).collect()
    for r in per:
        if (r.table_name, r.column_name) in rep:
            n = rep[(r.table_name, r.column_name)].n_failing
            assert r.mx <= n <= r.sm
    d = rep[("shop_orders", "days_since_prior_order")]
    assert d.nullable and d.n_missing > 0


def test_bounded_head_checks_only_see_the_head(spark, odd):
    full = {(r.table_name, r.column_name, r.check_name): r.n_failed
            for r in q.input_validation(spark, odd).collect()}
    head = {(r.table_name, r.column_name, r.check_name): r.n_failed
            for r in q.bounded_head_checks(spark, odd).collect()}
    for k, v in head.items():
        assert v <= full[k]


def test_quality_report_is_written_as_one_document(spark, odd, tmp_path):
    found = q.data_quality_report(spark, odd, str(tmp_path / "report")).count()
    document = json.loads(spark.read.text(str(tmp_path / "report")).first()[0])
    assert len(document["violations"]) == found > 0 and document["summary"]["status"] in ("pass", "fail")
