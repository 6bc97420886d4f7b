"""Writers: Parquet tables, a single CSV file, JSON records, and atomic
publication of a finished table.

File-system calls go through Hadoop's ``FileSystem`` of the session, so the
same code works on a local disk and on shared cluster storage.
"""

from __future__ import annotations

import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in a folder."""
    fs, p = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(p) if f.isDirectory())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers, JSON records) in one go: to a
    temporary name first, then renamed into place, replacing an older
    version of the same file atomically."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        p.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    rename_opt = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_opt, 1)
    options[0] = rename_opt.OVERWRITE
    ctx.rename(tmp, p, options)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, keep_existing: bool = False) -> None:
    """Write Parquet. An existing output is replaced with a warning, or,
    with ``keep_existing``, left untouched and an error raised."""
    spark = df.sparkSession
    if path_exists(spark, path):
        if keep_existing:
            raise FileExistsError(f"output exists and is kept: {path}")
        log.warning("replacing existing output %s", path)
    df.write.mode("overwrite").parquet(path)


def write_sorted_table(df: DataFrame, path: str, keys, keep_existing: bool = False) -> None:
    """Write a table globally sorted by ``keys``: range partitions, each
    sorted, so the part files are in key order."""
    write_table(df.orderBy(*keys), path, keep_existing)


CURRENT = "current.json"


def publish_table(df: DataFrame, path: str, identity: str = "") -> None:
    """Write ``df`` as a new version under ``path``, then point readers to it.

    The pointer is one small file that is replaced atomically, so readers find
    the previous complete table until the new one is whole, and at no moment
    none. ``identity`` says what the table was made from.
    """
    version = f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{version}")
    write_text_file(df.sparkSession, f"{path}/{CURRENT}",
                    json.dumps({"version": version, "identity": identity}))


def published_identity(spark: SparkSession, path: str) -> str | None:
    """What the current version under ``path`` was made from; None if there is no version."""
    text = read_text_file(spark, f"{path}/{CURRENT}")
    return json.loads(text)["identity"] if text else None


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a table written by ``publish_table``."""
    text = read_text_file(spark, f"{path}/{CURRENT}")
    if not text:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(f"{path}/{json.loads(text)['version']}")


def write_single_csv(df: DataFrame, path: str) -> None:
    """One UTF-8 CSV file with a header (for small reports: the leaderboard).
    The data is coalesced to one task, so only use it on bounded results."""
    (df.coalesce(1).write.mode("overwrite").option("header", True)
     .option("encoding", "UTF-8").csv(path))


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Store one record (run metrics) as one JSON document."""
    write_text_file(spark, path, json.dumps(record, indent=2, sort_keys=True, default=str))


def output_summary(df: DataFrame) -> DataFrame:
    """(column_name, position, data_type, n_rows) of a written table; warns
    when it is empty."""
    spark = df.sparkSession
    n_rows = df.select(F.count(F.lit(1))).first()[0]
    if n_rows == 0:
        log.warning("written table is empty")
    rows = [(f.name, i + 1, f.dataType.simpleString(), n_rows)
            for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "column_name string, position int, data_type string, n_rows bigint")
