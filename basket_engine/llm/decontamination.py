"""Find benchmark items inside documents by containment of word shingles.

Each item is sketched by its smallest shingle hashes (bottom-k MinHash). How
many are needed depends on the item's size class: enough that a document which
holds the asked share of any item of the class must hold one of them. So the
sketch finds every match, however long the document, and only documents with a
hit are compared shingle by shingle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basket_engine.operators.joins import bounded_broadcast
from basket_engine.session import ensure_checkpoint_dir

SHINGLE = 5
MIN_CONTAINMENT = 0.8
BREAKS = r"[^\p{L}\p{N}]+"


def _with_words(df: DataFrame, name: str) -> DataFrame:
    """Replace the text ``_t`` by the array ``name`` of its lower-case runs of letters and digits."""
    return df.withColumn(name, F.filter(F.split(F.lower("_t"), BREAKS), lambda w: w != "")).drop("_t")


def _shingles(words: str, size: int) -> Column:
    """Distinct runs of ``size`` words; none if there are fewer words."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                       lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.when(F.size(words) >= size, F.array_distinct(runs)).otherwise(
        F.array().cast("array<string>"))


def _run_code(words: Column, size: int) -> Column:
    """Hash of one run of words, made from the words' own hashes."""
    return F.xxhash64(*[F.xxhash64(F.get(words, F.lit(k))) for k in range(size)])


def _needed(size: Column, share: float) -> Column:
    """Fewest shingles out of ``size`` that make up the share."""
    return F.ceil(size * F.lit(share) - F.lit(1e-9))


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                    item_id: str = "item_id", doc_text: str = "text", item_text: str = "text",
                    shingle: int = SHINGLE, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Pairs of document and item where the document holds enough of the item's shingles.

    Returns (doc_id, item_id, containment) once per pair; containment is the
    share of the item's distinct shingles found in the document. Items and
    documents under ``shingle`` words, and null texts, match nothing. Null ids
    are reported like any other; rows that repeat an id count as one, with the
    highest containment of any. Other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = _with_words(items.select(F.col(f"`{item_id}`").alias("item_id"),
                                      F.coalesce(f"`{item_text}`", F.lit("")).alias("_t")), "words")
    wanted = (wanted.withColumn("wanted", _shingles("words", shingle)).drop("words")
              .filter(F.size("wanted") > 0))
    # Size classes double: the largest item of a class decides the length of its sketches,
    # the smallest one how many shingles a document must have.
    floor = F.pow(F.lit(2), F.floor(F.log2(F.size("wanted"))))
    largest = 2 * floor - 1
    wanted = (wanted.withColumn("least", _needed(floor, min_containment))
              .withColumn("length", (largest - _needed(largest, min_containment) + 1).cast("int"))
              .checkpoint())
    sketches = wanted.select("item_id", "least", F.explode(F.slice(F.array_sort(F.transform(
        "wanted", lambda s: _run_code(F.split(s, " "), shingle))), F.lit(1), F.col("length")))
        .alias("code"))
    highest = sketches.agg(F.max("code")).first()[0]
    read = docs.select(F.col(f"`{doc_id}`").alias("doc_id"),
                       F.coalesce(f"`{doc_text}`", F.lit("")).alias("_t"))
    # Outer explode: the inner one would work out the array twice, once to test its size.
    codes = (read.select("doc_id", F.transform(F.split(F.lower("_t"), BREAKS),
                                               lambda w: F.xxhash64(w)).alias("hashes"))
             .select("doc_id", F.size("hashes").alias("n"),
                     F.filter(F.transform("hashes", lambda h, i: F.xxhash64(
                         h, *[F.get("hashes", i + k) for k in range(1, shingle)])),
                         lambda c: c <= F.lit(highest)).alias("codes"))
             .select("doc_id", "n", F.explode_outer("codes").alias("code")))
    candidates = (codes.join(bounded_broadcast(sketches), "code").filter(F.col("n") >= F.col("least"))
                  .select("doc_id", "item_id").distinct().checkpoint())
    pairs = candidates.join(bounded_broadcast(wanted.select("item_id", "wanted")),
                            candidates["item_id"].eqNullSafe(wanted["item_id"])).select(
        F.col("doc_id").alias("_doc"), candidates["item_id"], "wanted")
    found = read.join(bounded_broadcast(pairs, 200_000), F.col("doc_id").eqNullSafe(F.col("_doc")))
    found = _with_words(found, "words").withColumn("containment", F.size(F.array_intersect(
        F.col("wanted"), _shingles("words", shingle))) / F.size("wanted"))
    # Filtered only after the aggregate: an earlier filter would move into the join and work
    # out the words again for every shingle.
    return (found.groupBy(F.col("doc_id").alias(doc_id), F.col("item_id").alias(item_id))
            .agg(F.max("containment").alias("containment"))
            .filter(F.col("containment") >= min_containment - 1e-9))
