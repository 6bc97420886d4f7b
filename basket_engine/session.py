"""Spark session helpers.

The library never hard-codes a cluster layout: it reads what the session says.
Long lineages are cut with ``DataFrame.checkpoint()`` into the shared folder
named by ``spark.checkpoint.dir``; only when that setting is absent (a local
run or a test) does :func:`ensure_checkpoint_dir` pick a folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, and splits skewed join partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints that no DataFrame refers to any more leave the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (seen rows, running counts) grows with the data: keep
    # it in RocksDB on local disk, checkpointed with the query, not on heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "basket_engine",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, choosing one only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is; a cluster session without it is an error. A local session without it
    gets a fresh folder under the system temporary directory.
    """
    sc = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage: "
                               "jobs checkpoint and keep state there")
        current = tempfile.mkdtemp(prefix="basket-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def work_dir(spark: SparkSession, name: str) -> str:
    """A job-owned folder under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark)
    path = os.path.join(base, name) if "://" not in base else base.rstrip("/") + "/" + name
    return path


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder under the shared one and read back.

    Like a checkpoint it cuts the lineage and computes the rows once, but columnar
    files take a fraction of the disk and each reader loads only its columns. The
    order of the rows is not kept. The folder stays, as other stored results do."""
    path = work_dir(rows.sparkSession, f"stored/{uuid.uuid4().hex[:12]}")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
