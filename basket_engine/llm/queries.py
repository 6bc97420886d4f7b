"""Queries (spark, data_dir) over the text tables of a folder, with production settings."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basket_engine.llm import (balanced_packing, decontamination, exact_copies, language, licenses,
                               packing, periodic_runs, repeated_passages, secrets, shards, simhash,
                               token_alignment)
from basket_engine.session import work_dir

SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "documents")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans as kind:start:end."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    ratios = secrets.train_transition_ratios(secrets.labelled_strings(docs))
    found = secrets.find_secrets(docs, ratios)

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != secrets.MODEL_KIND)
    return found.select("doc_id", *[of(k).alias(f"n_{k}") for k in secrets.PATTERNS],
                        F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of the labels is held out from training."""
    docs = _documents(spark, data_dir)
    profiles = language.train_profiles(docs.filter(~_held_out()))
    return language.identify_languages(
        docs.select("doc_id", _held_out().alias("held_out"), "text"), profiles).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes, equal texts together."""
    docs = _documents(spark, data_dir)
    rows = shards.assign_shards(
        docs.select("doc_id", "text", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")),
        SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_copies.exact_copies(_documents(spark, data_dir))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_copies(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least 80 percent of a benchmark item's five-word shingles."""
    return decontamination.contained_items(_documents(spark, data_dir),
                                           _table(spark, data_dir, "benchmark"))


def _checked_pieces(docs: DataFrame) -> DataFrame:
    return packing.token_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every document's tokens in sequences of 2,048."""
    return packing.place_pieces(_checked_pieces(_documents(spark, data_dir)).drop("ids"))


def pack(docs: DataFrame) -> DataFrame:
    """The same for any documents, with the token ids of every piece in ``ids``,
    as little-endian 32-bit numbers."""
    return packing.place_pieces(_checked_pieces(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    found = licenses.find_licenses(docs, licenses.word_rarity(docs))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after the passages of 50 words that an earlier one has are cut out."""
    cut = repeated_passages.drop_repeated_passages(_documents(spark, data_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every text, the longest one, and checksums of all runs and of
    the text without repeats."""
    found = periodic_runs.cut_repeats(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("_run", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("_run.start")).alias("start"), F.col("_run.length").alias("length"),
                    (-F.col("_run.period")).alias("period"),
                    F.expr("1000 * _run.length div -_run.period").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"),
                    F.sha2("text", 256).alias("collapsed_sha256")))


def packed_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in full sequences of 4,096 that cost about the same."""
    tokens = balanced_packing.store_tokens(_documents(spark, data_dir),
                                           work_dir(spark, f"tokens-{uuid.uuid4().hex[:12]}"))
    placed = balanced_packing.place_by_cost(tokens.drop("ids")).checkpoint()
    whole = placed.filter("part = length").withColumn("ids_crc32", F.col("checksum"))
    part = F.substring("ids", (4 * F.col("at") + 1).cast("int"), (4 * F.col("part")).cast("int"))
    cut = (placed.filter("part < length").join(tokens.select("piece", "ids"), "piece")
           .withColumn("ids_crc32", F.crc32(part)).drop("ids"))
    return whole.unionByName(cut).select(
        "doc_id", (F.col("start") + F.col("at")).alias("start"), F.col("part").alias("length"),
        "ids_crc32", "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    rows = token_alignment.align_tokens(_documents(spark, data_dir))
    return rows.select("doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"),
                       "n_groups", "n_links", "n_best", "count_sum",
                       F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
                       .alias("groups_sha256"))
