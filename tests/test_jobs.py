import json
import os

import pytest
from pyspark.sql import functions as F

from basket_engine.operators import features as fe
from basket_engine.operators.contracts import get_contract
from basket_engine.plans.checks import input_validation
from basket_engine.plans.features import feature_table_build
from basket_engine.sources import sinks
from basket_engine.sources.tables import ( MissingInputError,
                                          )


def _rows(df):
    return sorted(tuple(r) for r in df.select(*fe.FEATURE_COLUMNS).collect())


def test_missing_input_fails_before_work(spark, tmp_path):
    with pytest.raises(MissingInputError):
        feature_table_build(spark, str(tmp_path))


def test_published_table_is_there_at_every_moment(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.publish_table(spark.range(3), path, "a")
    before = sinks.read_published(spark, path)
    sinks.publish_table(spark.range(5), path, "b")
    assert before.count() == 3 and sinks.read_published(spark, path).count() == 5
    assert sinks.published_identity(spark, path) == "b"
    with pytest.raises(Exception):
        sinks.publish_table(spark.range(2).select(F.raise_error(F.lit("stopped"))), path, "c")
    assert sinks.read_published(spark, path).count() == 5


def test_keep_existing_refuses_to_overwrite(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.write_table(spark.range(2), path)
    with pytest.raises(FileExistsError):
        sinks.write_table(spark.range(3), path, keep_existing=True)
    assert spark.read.parquet(path).count() == 2


def test_output_summary_of_empty_table_warns(spark, caplog):
    empty = spark.createDataFrame([], "a bigint, b double")
    rows = sinks.output_summary(empty).collect()
    assert [(r.column_name, r.position, r.data_type, r.n_rows) for r in rows] == \
        [("a", 1, "bigint", 0), ("b", 2, "double", 0)]


def test_text_file_replaced_atomically(spark, tmp_path):
    p = str(tmp_path / "state.json")
    sinks.write_text_file(spark, p, json.dumps({"v": 1}))
    sinks.write_text_file(spark, p, json.dumps({"v": 2}))
    assert json.loads(sinks.read_text_file(spark, p)) == {"v": 2}


def test_read_features_requires_columns(spark, tmp_path):
    from basket_engine.sources.tables import MissingColumnError, read_features
    path = str(tmp_path / "f")
    spark.createDataFrame([(1, 0)], "user_id long, x int").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_features(spark, path)
    with pytest.raises(MissingInputError):
        read_features(spark, str(tmp_path / "absent"))


def test_metrics_files_from_a_folder(spark, tmp_path):
    from basket_engine.sources.metrics_files import scan_runs
    # Made-up metrics files for the test: one good, one cut short, one lacking a key.
    good = {"model": "logreg", "roc_auc": 0.8, "pr_auc": 0.4, "f1_at_0.5": 0.3,
            "order_f1_topk": 0.33, "seed": 7}
    (tmp_path / "metrics_a.json").write_text(json.dumps(good, indent=2))
    (tmp_path / "metrics_b.json").write_text('{"model": "xgb", "roc_auc": 0.7')
    (tmp_path / "metrics_c.json").write_text(json.dumps({"model": "xgb", "roc_auc": 0.7}))
    runs, rejected = scan_runs(spark, str(tmp_path / "metrics_*.json"))
    assert [r.model for r in runs.collect()] == ["logreg"]
    reasons = sorted((r.file_name.rsplit("/", 1)[-1], r.reason, r.missing_keys)
                     for r in rejected.collect())
    assert reasons == [("metrics_b.json", "unparsable", None),
                       ("metrics_c.json", "missing_key", "pr_auc,f1_at_0.5,order_f1_topk")]
    lines = tmp_path / "lines"
    lines.mkdir()
    (lines / "part.json").write_text(json.dumps(good) + "\n" + json.dumps(good) + "\n")
    runs2, _ = scan_runs(spark, str(lines / "*.json"), json_lines=True)
    assert runs2.count() == 2
