"""Find licences in texts by the positions of their words, the rarest first.

Every notice in ``NOTICES`` has a mandatory phrase. Only texts that hold the
rarest word of some phrase are looked at further: each of their words votes for
the places where the notices that have it would begin. Where votes agree, the
notice's mandatory phrase must stand there word for word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Exact phrases and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Label, words of a customary notice, and the phrase in it that must be present.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files", "permission is hereby granted"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license", "gnu general public license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license",
     "gnu lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license",
     "gnu affero general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted", "redistribution and use in source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution license",
     "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc0", "released under cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
]
AGREEING = 2
NOTICE = 1 << 40          # a vote is the notice's number times this, plus where it would begin,
BEFORE = 1_000            # counted from so many words before the text
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _line(text: Column) -> Column:
    """The words of a text, A-Z lower-cased, each with one space before and after it."""
    value = F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))
    return F.regexp_replace(F.translate(value, CAPITALS, SMALL), BREAKS, " ")


def _words(line: Column) -> Column:
    return F.filter(F.split(line, " "), lambda w: w != "")


def word_rarity(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word in the notices.

    A word that no document holds has 0: it cannot place a notice anywhere.
    """
    known = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    held = F.array_distinct(F.filter(_words(_line(F.col(f"`{text}`"))), lambda w: w.isin(known)))
    counts = docs.select(F.explode_outer(held).alias("word")).dropna().groupBy("word").count()
    holders = {r["word"]: r["count"] for r in counts.collect()}
    total = docs.count()
    return {w: math.log((total + 1) / holders[w]) if w in holders else 0.0 for w in known}


def _index(rarity: dict[str, float]) -> tuple[dict[str, list[tuple[int, int]]], list[str]]:
    """Postings (notice, position) of all words of the notices, and each phrase's rarest word.

    A word without a rarity is in no document, so it counts as the rarest.
    """
    postings: dict[str, list[tuple[int, int]]] = {}
    for n, (_, notice, _) in enumerate(NOTICES):
        for place, word in enumerate(notice.split()):
            postings.setdefault(word, []).append((n, place))
    rarest = {max(phrase.split(), key=lambda w: (rarity.get(w) or math.inf, w))
              for _, _, phrase in NOTICES}
    return postings, sorted(rarest)


def _spaces(part: Column) -> Column:
    return F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))


def find_licenses(docs: DataFrame, rarity: dict[str, float], text: str = "text") -> DataFrame:
    """Add what licences each text names.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often exact
    phrases stand in the text, and the word numbers, from 0, where the first
    and last begin (null without any); ``base_labels`` and ``labels``: sorted
    arrays of the phrases' labels alone and with those of notices; ``score``:
    1 with an exact phrase, otherwise the greatest share of a notice's words
    found in place. Null counts as an empty text. Other columns and
    repeated rows stay; existing columns with these names are replaced.
    """
    added = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    postings, rarest = _index(rarity)
    pattern = "(?<= )(?:" + "|".join(sorted(PHRASES)) + ")(?= )"
    df = (docs.select(F.struct(*others).alias("_row"), _line(F.col(f"`{text}`")).alias("_line"))
          .withColumn("_words", _words(F.col("_line")))
          .withColumn("_exact", F.regexp_extract_all("_line", F.lit(pattern), F.lit(0)))
          .withColumn("_gaps", F.when(F.size("_exact") > 0, F.split("_line", pattern, -1))))
    labels_of = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    df = df.withColumn("base_labels", F.array_sort(F.array_distinct(
        F.transform("_exact", lambda p: F.element_at(labels_of, p)))))

    # Votes: a notice and the word number where it would begin, as one number each and sorted,
    # so that equal ones are neighbours.
    at = F.create_map(*[x for word, found in sorted(postings.items()) for x in (
        F.lit(word), F.array(*[F.lit(n * NOTICE + BEFORE - place) for n, place in found]))])
    placed = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda x: x["word"].isin(sorted(postings)))
    votes = F.flatten(F.transform(placed, lambda x: F.transform(
        F.element_at(at, x["word"]), lambda notice: notice + x["at"])))
    promising = F.arrays_overlap("_words", F.array(*[F.lit(w) for w in rarest]))
    df = df.withColumn("_votes", F.when(promising, F.sort_array(votes)).otherwise(
        F.array().cast("array<long>")))
    # Where each run of equal votes begins; up to the next one they are counted.
    changes = F.zip_with("_votes", F.concat(F.array(F.lit(-1)), "_votes"), lambda v, earlier: F.when(
        v != earlier, v))
    df = df.withColumn("_firsts", F.filter(F.transform(changes, lambda v, i: F.struct(
        v.alias("vote"), i.alias("at"))), lambda x: x["vote"].isNotNull()))
    counted = F.zip_with("_firsts", F.expr("slice(_firsts, 2, size(_firsts))"), lambda a, b: F.struct(
        F.floor(a["vote"] / NOTICE).cast("int").alias("notice"),
        (a["vote"] % NOTICE - BEFORE).cast("int").alias("begin"),
        (F.coalesce(b["at"], F.size("_votes")) - a["at"]).alias("n")))
    df = df.withColumn("_agreed", F.filter(counted, lambda x: x["n"] >= AGREEING))

    phrases = F.array(*[F.lit(phrase) for _, _, phrase in NOTICES])
    starts = F.array(*[F.lit(f" {notice} ".split(f" {phrase} ")[0].count(" "))
                       for _, notice, phrase in NOTICES])
    names = F.array(*[F.lit(label) for label, _, _ in NOTICES])
    sizes = F.array(*[F.lit(len(notice.split())) for _, notice, _ in NOTICES])

    def confirmed(x: Column) -> Column:
        phrase, begin = F.get(phrases, x["notice"]), x["begin"] + F.get(starts, x["notice"])
        there = F.slice("_words", F.greatest(begin, F.lit(0)) + 1, _spaces(phrase) + 1)
        return (begin >= 0) & (F.array_join(there, " ") == phrase)

    df = df.withColumn("_notices", F.filter("_agreed", confirmed))
    share = F.transform("_notices", lambda x: x["n"] / F.get(sizes, x["notice"]))
    last = F.try_element_at("_gaps", F.lit(-1))
    return df.select(
        *[F.col(f"_row.`{c}`") for c in docs.columns if c not in added],
        F.size("_words").cast("long").alias("n_words"),
        F.size("_exact").cast("long").alias("n_base"),
        (_spaces(F.get("_gaps", F.lit(0))) - 1).cast("long").alias("first_word"),
        (F.size("_words") - (_spaces(last) - 1) - _spaces(F.try_element_at("_exact", F.lit(-1))) - 1)
        .cast("long").alias("last_word"),
        "base_labels",
        F.array_sort(F.array_union("base_labels", F.transform(
            "_notices", lambda x: F.get(names, x["notice"])))).alias("labels"),
        F.when(F.size("_exact") > 0, 1.0).otherwise(F.coalesce(F.array_max(share), F.lit(0.0)))
        .alias("score"))
