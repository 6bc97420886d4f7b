"""Judge web captures by dated host lists as they stood when each page was fetched.

A list entry holds from its date until the next entry for the same host. These
validity intervals are cut at the borders of fixed periods, so that captures
and intervals meet on (host, period): the captures of a very common host spread
over periods, and an entry from another time is never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 90


def url_host(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(F.rtrim(host, F.lit("."))), F.lit(""))


def _period(date: Column) -> Column:
    return F.floor(F.unix_seconds(date) / (PERIOD_DAYS * 86_400))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn entries (host, blocked, dated_at) into (host, blocked, dated_at, until).

    ``until`` is exclusive, and null for an entry still in force. Of several
    entries for one host and moment, blocking wins. Entries without a host or a
    date are void; a null ``blocked`` takes the host off the list.
    """
    entries = (entries.filter(F.col("host").isNotNull() & F.col("dated_at").isNotNull())
               .groupBy(F.lower("host").alias("host"), "dated_at")
               .agg(F.max("blocked").alias("blocked")))
    later = Window.partitionBy("host").orderBy("dated_at")
    return entries.withColumn("until", F.lead("dated_at").over(later))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                   fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``host``, ``listed_host``, ``listed_at`` and ``blocked`` to every capture.

    The entries of the capture's host and its parent domains that were in force
    at the fetch count; the longest host wins. ``blocked`` is false, and the
    listing columns are null, where none was: also without a fetch time or a
    host. All rows and other columns stay, repeated ones included; existing
    columns with the added names are replaced.
    """
    added = ("host", "listed_host", "listed_at", "blocked")
    rows = (captures.select(*[F.col(f"`{c}`") for c in captures.columns if c not in added],
                            url_host(F.col(f"`{url}`")).alias("host")))
    visits = (rows.select("host", F.col(f"`{fetched_at}`").alias("_at")).dropna().distinct()
              .withColumn("_labels", F.split("host", r"\."))
              .withColumn("_skip", F.explode(F.sequence(F.lit(1), F.size("_labels"))))
              .select("host", "_at", F.array_join(F.expr("slice(_labels, _skip, size(_labels))"), ".")
                      .alias("_listed"), _period(F.col("_at")).alias("_period")))
    last = captures.agg(F.max(f"`{fetched_at}`")).first()[0]
    spans = (validity_intervals(entries).filter(F.col("blocked").isNotNull())
             .filter(F.col("dated_at") <= F.lit(last))
             .withColumn("_period", F.explode(F.sequence(
                 _period(F.col("dated_at")), _period(F.least("until", F.lit(last))))))
             .select(F.col("host").alias("_listed"), "_period", "blocked", "dated_at", "until"))
    in_force = (F.col("dated_at") <= F.col("_at")) & (
        F.col("until").isNull() | (F.col("_at") < F.col("until")))
    verdicts = (visits.join(spans, ["_listed", "_period"]).filter(in_force)
                .groupBy("host", F.col("_at").alias("_fetched"))
                .agg(F.max(F.struct(F.length("_listed").alias("n"), "_listed", "dated_at", "blocked"))
                     .alias("_best")).withColumnRenamed("host", "_host"))
    return (rows.join(verdicts, (F.col("host") == F.col("_host"))
                      & (F.col(f"`{fetched_at}`") == F.col("_fetched")), "left")
            .select(*rows.columns, F.col("_best._listed").alias("listed_host"),
                    F.col("_best.dated_at").alias("listed_at"),
                    F.coalesce("_best.blocked", F.lit(False)).alias("blocked")))
