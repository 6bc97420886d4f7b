"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent character n-grams of a language in order. A
document gets the language whose profile its own list differs from least: each
n-gram of the document adds the number of places it is away from its place in
the profile, or the profile's length where the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.llm.text_batches import portions

UNKNOWN = "und"
PROFILE_LENGTH = 400
ROWS_PER_LANGUAGE = 10_000
SPACE = 32
CHUNK = 1 << 20  # letters counted at a time, which bounds the memory of a very long text


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of a text's lower-case words.

    A code packs up to three code points of 21 bits. Words are padded with one
    space on either side; no n-gram reaches over a space into the next word.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, SPACE).astype(np.uint64)
    points = np.concatenate([[np.uint64(SPACE)], points, [np.uint64(SPACE)]])
    points = points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]
    found, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for at in range(0, len(points), CHUNK):
        part = points[at:at + CHUNK + 2]
        one, two, three = part[:CHUNK], part[:-1][:CHUNK], part[:-2][:CHUNK]
        pairs = two | part[1:][:len(two)] << np.uint64(21)
        inner = part[1:-1][:len(three)]
        triples = three | inner << np.uint64(21) | part[2:][:len(three)] << np.uint64(42)
        new, n = np.unique(np.concatenate([one[one != SPACE], pairs, triples[inner != SPACE]]),
                           return_counts=True)
        if len(found):
            new, place = np.unique(np.concatenate([found, new]), return_inverse=True)
            n = np.bincount(place, np.concatenate([counts, n])).astype(np.int64)
        found, counts = new, n
    return found, counts


def profile(text: str | None, length: int = PROFILE_LENGTH) -> np.ndarray:
    """Codes of a text's most frequent n-grams, ties by code; empty without a letter."""
    codes, counts = ngrams(text)
    if len(codes) <= 1:  # at most the pair of two spaces around nothing
        return np.empty(0, np.uint64)
    return codes[np.argsort(-counts, kind="stable")[:length]]


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the n-grams of (lang, text) rows, a bounded portion of text at a time."""
    for labels, values in portions(batches):
        by_language: dict[str, list] = {}
        for label, value in zip(labels, values):
            by_language.setdefault(label, []).append(value)
        for label, texts in by_language.items():
            codes, counts = ngrams(" ".join(texts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * len(codes)), pa.array(codes.astype(np.int64)),
                 pa.array(counts)], ["lang", "code", "n"])


def train_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang",
                   length: int = PROFILE_LENGTH,
                   rows_per_language: int = ROWS_PER_LANGUAGE) -> dict[str, list[int]]:
    """Profiles of every language of ``labelled``: its most frequent n-grams in order.

    Rows without a text or a language teach nothing. A language with more than
    ``rows_per_language`` rows is fitted on about that many, chosen by a hash
    of the text, so the same rows give the same profiles. The result holds
    ``length`` numbers per language.
    """
    rows = (labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
            .filter(F.col("text").isNotNull() & F.col("lang").isNotNull()))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    grain = 1_000_000
    share = F.create_map(*[F.lit(x) for k, n in sizes.items()
                           for x in (k, min(grain, -(-grain * rows_per_language // n)))])
    rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(grain)) < F.element_at(share, F.col("lang")))

    total = (rows.select("lang", "text").mapInArrow(_count_by_language, "lang string, code long, n long")
             .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = total.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= length)
    profiles: dict[str, list[int]] = {k: [] for k in sorted(sizes)}
    for r in sorted(top.collect(), key=lambda r: r["place"]):
        profiles[r["lang"]].append(r["code"])
    return {k: codes for k, codes in profiles.items() if codes}


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
                       length: int = PROFILE_LENGTH) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row.

    ``score`` is 1 for a document whose list equals the profile and 0 for one
    that shares no n-gram with it. A text that is null or has no letter, and
    every text when there are no profiles, is ``und`` with score 0. Ties go to
    the language first in alphabetical order. Other columns pass through;
    existing ones named ``lang_pred`` or ``score`` are replaced.
    """
    names = sorted(profiles)
    tables = []
    for name in names:
        codes = np.array(profiles[name], np.int64).astype(np.uint64)
        order = np.argsort(codes)
        tables.append((codes[order], order))

    @F.pandas_udf("lang_pred string, score double")
    def closest(texts):
        import pandas as pd
        labels, scores = [], []
        for value in texts:
            own = profile(value, length)
            if not len(own) or not names:
                labels.append(UNKNOWN)
                scores.append(0.0)
                continue
            places, distances = np.arange(len(own)), []
            for codes, order in tables:
                at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                apart = np.where(codes[at] == own, np.abs(order[at] - places), length)
                distances.append(int(apart.sum()))
            best = int(np.argmin(distances))
            labels.append(names[best])
            scores.append(1.0 - distances[best] / (length * len(own)))
        return pd.DataFrame({"lang_pred": labels, "score": scores})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*kept, closest(F.col(f"`{text}`")).alias("_language"))
            .select(*kept, "_language.lang_pred", "_language.score"))
