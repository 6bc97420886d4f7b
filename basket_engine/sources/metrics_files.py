"""Metrics files written by training runs, read straight from storage.

Each file becomes one row (file_name, written_at, body): ``written_at`` is
the file's modification time. A folder of JSON Lines files (one record per
line, as Spark's JSON writer produces) is read with ``json_lines=True``:
every line is then a body of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket_engine.operators.runs import parse_runs


def read_metrics_files(spark: SparkSession, pattern: str, json_lines: bool = False) -> DataFrame:
    """(file_name, written_at, body) of every file matching ``pattern``."""
    raw = spark.read.text(pattern, wholetext=not json_lines).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("written_at"),
        F.col("value").alias("body"))
    if json_lines:
        # One body per line: number the lines of a file to keep names unique.
        raw = raw.filter(F.trim("body") != "").withColumn(
            "file_name", F.concat_ws("#", "file_name",
                                     F.monotonically_increasing_id().cast("string")))
    return raw


def scan_runs(spark: SparkSession, pattern: str, json_lines: bool = False):
    """(kept runs, rejected files) of the metrics files matching ``pattern``."""
    return parse_runs(read_metrics_files(spark, pattern, json_lines))
