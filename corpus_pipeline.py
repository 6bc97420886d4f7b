"""Turn the documents of a folder into packed training sequences, stage by stage.

Each stage is a function (spark, docs, data_dir) that takes what its predecessor
kept. All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basket_engine.llm import decontamination, exact_copies, language, queries, simhash
from basket_engine.session import work_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language can be told; those without any letter go.

    If no document has a label to learn from, all with letters stay.
    """
    profiles = language.train_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    told = language.identify_languages(docs, profiles)
    return told.filter(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, which tells rows apart by id and text, and orders them by id, null last."""
    return docs.withColumn("_key", F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
        exact_copies.text_digest("text").alias("digest")))


def _keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """One row for each key: of those that repeat it, the one with the longest text."""
    order = F.struct(F.length("text"), F.xxhash64("text"))
    rows = (_keyed(docs).groupBy("_key")
            .agg(F.max_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), order).alias("_row")))
    return rows.join(keys, "_key", "left_semi").select("_row.*")


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside, whether or not ids repeat or lack."""
    copies = exact_copies.exact_copies(docs).filter("kept")
    return _keep(docs, copies.select(F.struct(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"),
        F.col("text_sha256").alias("digest")).alias("_key")))


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = simhash.near_copies(_keyed(docs), "_key")
    return _keep(docs, groups.filter(F.col("_key") == F.col("component_id")).select("_key"))


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    keyed = _keyed(docs)
    leaks = decontamination.contained_items(keyed, items, "_key").select("_key").distinct()
    return keyed.join(leaks, "_key", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the tokens of every document a place in sequences of 2,048.

    Sorted by ``sequence_id`` and ``offset``, the column ``ids`` (little-endian
    32-bit numbers) is the text to train on."""
    return queries.pack(docs)


STAGES = [
    ("language", known_language),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``.

    Each result is written to the session's shared folder and read back, so a
    lost executor never repeats an earlier stage.
    """
    folder = work_dir(spark, f"corpus-{uuid.uuid4().hex[:12]}")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
