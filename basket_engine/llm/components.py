"""Connected components of a link table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, root): every linked node with the smallest node it can reach.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats;
    a link with a null end or of a node with itself joins nothing. Each round
    hangs every node's neighbours on the smallest of them, larger neighbours
    first and smaller ones second, until nothing moves. Rounds grow with the
    logarithm of the nodes. Only aggregates with map-side combining and
    equi-joins are used, so a node with very many links does not pile up in
    one task. The checkpoint folder must be set.
    """
    links = (links.filter(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    mark = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        hung = (both.join(lowest, "a").filter(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        hung = (hung.join(lowest, "a")
                .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                          F.struct(F.col("b").alias("a"), F.col("low").alias("b"))))
                        .alias("link")).select("link.*")
                .filter(F.col("a") != F.col("b")).distinct())
        links = hung.checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == mark:
            break
        mark = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root")).distinct()
