"""Find credentials in texts: fixed patterns plus character Markov models.

Two first-order Markov models give the probability of one character following
another in random strings and in ordinary identifiers. A long token whose
transitions are likelier under the first model is reported as a secret.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern of each fixed kind, and the fewest characters of the group that a
# match must hold to count. Matches are taken leftmost first and never overlap
# within a kind; shorter ones are dropped only afterwards.
PATTERNS = {
    "assign": (r"""(?i)(?=[psta])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
MODEL_KIND = "random"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = 66  # characters that TOKEN allows, the range of one transition
FIRST, CODES = 43, 80  # code points "+" to "z", which hold that alphabet
BLOCK = 256


def _positions(pieces: Column) -> Column:
    """Start and end of every match, from structs (gap, len, size).

    Running sums go block by block: a text with very many matches costs time
    in proportion to their number, not to its square.
    """
    total = lambda parts, value: F.aggregate(parts, F.lit(0), lambda acc, x: acc + value(x))
    blocks = F.sequence(F.lit(0), F.floor(F.size(pieces) / BLOCK).cast("int"))
    part = lambda b: F.slice(pieces, b * BLOCK + 1, BLOCK)
    sums = F.transform(blocks, lambda b: total(part(b), lambda x: x["gap"] + x["len"]))

    def walk(b: Column) -> Column:
        start = F.struct(total(F.slice(sums, F.lit(1), b), lambda x: x).alias("at"),
                         F.array().cast("array<struct<start:int,end:int,size:int>>").alias("found"))

        def step(acc: Column, x: Column) -> Column:
            end = acc["at"] + x["gap"] + x["len"]
            span = F.struct((acc["at"] + x["gap"]).alias("start"), end.alias("end"),
                            x["size"].alias("size"))
            return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))
        return F.aggregate(part(b), start, step, lambda acc: acc["found"])

    return F.flatten(F.transform(blocks, walk))


def _spans(df: DataFrame, text: str, name: str, pattern: str, group: int) -> DataFrame:
    """Add the array column ``name``: (start, end, size, value) of each match of ``pattern``.

    Positions are code points; ``size`` is the length of ``group``.
    """
    found = df.withColumn("_all", F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    found = found.withColumn("_size", F.when(
        F.size("_all") > 0, F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
        .otherwise(F.col("_all")) if group else F.col("_all"))
    gaps = F.slice(F.split(F.col(text), pattern, -1), F.lit(1), F.size("_all"))
    pieces = F.zip_with(F.zip_with(gaps, "_all", lambda g, m: F.struct(
        F.length(g).alias("gap"), F.length(m).alias("len"))), "_size",
        lambda p, s: F.struct(p["gap"].alias("gap"), p["len"].alias("len"),
                              F.length(s).alias("size")))
    empty = F.array().cast("array<struct<gap:int,len:int,size:int>>")
    found = found.withColumn("_pieces", F.when(F.size("_all") > 0, pieces).otherwise(empty))
    found = found.withColumn("_at", F.when(F.size("_pieces") > 0, _positions(F.col("_pieces")))
                             .otherwise(F.array().cast("array<struct<start:int,end:int,size:int>>")))
    value = F.zip_with("_at", "_all", lambda p, m: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), p["size"].alias("size"),
        m.alias("value")))
    return found.withColumn(name, value).drop("_all", "_size", "_pieces", "_at")


def labelled_strings(docs: DataFrame, text: str = "text", max_rows: int = 20_000) -> DataFrame:
    """Labelled samples (value string, is_secret boolean) made from a corpus.

    Random strings are Base64 and hexadecimal digests of the texts; ordinary
    identifiers are runs of letters of the texts, alone and joined by ``_``.
    About ``max_rows`` texts, chosen by hash, are used.
    """
    total = max(1, docs.count())
    picked = docs.select(F.coalesce(text, F.lit("")).alias("_t")).filter(
        F.pmod(F.xxhash64("_t"), F.lit(1_000_000)) < F.lit(int(1_000_000 * max_rows / total)))
    picked = picked.select(F.sha2("_t", 256).alias("_digest"), F.slice(
        F.split("_t", "[^A-Za-z]+", 10), 2, 8).alias("_words"))
    digest = F.col("_digest")
    joined = lambda glue, n: F.array_join(F.slice("_words", 1, n), glue)
    return (picked.select(F.explode(F.array(
        F.struct(F.base64(F.unhex(digest)).alias("value"), F.lit(True).alias("is_secret")),
        F.struct(F.base64(F.unhex(F.sha2(digest, 512))).alias("value"),
                 F.lit(True).alias("is_secret")),
        F.struct(digest.alias("value"), F.lit(True).alias("is_secret")),
        F.struct(joined("_", 8).alias("value"), F.lit(False).alias("is_secret")),
        F.struct(joined("", 8).alias("value"), F.lit(False).alias("is_secret")),
        F.struct(F.upper(joined("_", 4)).alias("value"), F.lit(False).alias("is_secret")),
        F.struct(F.lower(joined("/", 8)).alias("value"), F.lit(False).alias("is_secret")),
        F.struct(F.lower(joined("-", 8)).alias("value"), F.lit(False).alias("is_secret")),
    )).alias("s")).select("s.value", "s.is_secret").filter(F.length("value") > 1))


def _code(char: Column) -> Column:
    return F.greatest(F.lit(0), F.least(F.ascii(char) - FIRST, F.lit(CODES - 1)))


def _transitions(token: Column) -> Column:
    """Array index (from 0) of each pair of neighbouring characters."""
    chars = F.split(token, "")
    return F.zip_with(F.slice(chars, F.lit(1), F.length(token) - 1),
                      F.slice(chars, F.lit(2), F.length(token) - 1),
                      lambda a, b: _code(a) * CODES + _code(b))


def train_transition_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character transition, from labelled samples.

    ``samples`` has ``value`` and ``is_secret``; rows with a null in either,
    or of fewer than two characters, teach nothing. The counts are smoothed by
    one, so without samples every ratio is 0. The model has 80 x 80 entries
    whatever the number of samples.
    """
    usable = samples.filter(F.col("is_secret").isNotNull() & (F.length("value") > 1))
    counts = (usable.select("is_secret", F.explode(_transitions(F.col("value"))).alias("pair"))
              .groupBy("pair").agg(F.count_if("is_secret").alias("secret"),
                                   F.count_if(~F.col("is_secret")).alias("plain")))
    seen = {r["pair"]: (r["secret"], r["plain"]) for r in counts.collect()}
    after = [[0, 0] for _ in range(CODES)]
    for pair, (secret, plain) in seen.items():
        after[pair // CODES][0] += secret
        after[pair // CODES][1] += plain
    ratios = []
    for pair in range(CODES * CODES):
        secret, plain = seen.get(pair, (0, 0))
        of_secret, of_plain = after[pair // CODES]
        ratios.append(math.log((secret + 1) / (of_secret + ALPHABET))
                      - math.log((plain + 1) / (of_plain + ALPHABET)))
    return ratios


def mean_ratio(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's transitions; above 0 looks random."""
    table = F.split(F.lit(",".join(f"{x:.2f}" for x in ratios)), ",").cast("array<double>")
    return F.aggregate(_transitions(token), F.lit(0.0),
                       lambda acc, i: acc + F.get(table, i)) / (F.length(token) - 1)


def find_secrets(docs: DataFrame, ratios: list[float], text: str = "text",
                 min_ratio: float = 0.5) -> DataFrame:
    """Add ``secrets``: array of (start, end, kind, value), by start, then kind.

    Every fixed-pattern match stays. Tokens of 20 or more characters that no
    fixed match overlaps are added as kind ``random`` when their mean
    log-likelihood ratio reaches ``min_ratio``. Positions are code points, the
    end exclusive. A null text counts as empty and has an empty array; other
    columns, of any name but ``secrets``, pass through, and repeated rows stay.
    """
    others = [F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "secrets"]
    df = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_t"))
    kinds = [*PATTERNS, MODEL_KIND]

    def ranked(spans: Column, kind: str) -> Column:
        return F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.lit(kinds.index(kind)).alias("rank"),
            x["end"].alias("end"), x["value"].alias("value")))

    def long_enough(spans: str, least: int) -> Column:
        return F.filter(spans, lambda x: x["size"] >= least)

    for kind, (pattern, group, least) in PATTERNS.items():
        df = _spans(df, "_t", f"_{kind}", pattern, group)
        df = df.withColumn(f"_{kind}", ranked(long_enough(f"_{kind}", least), kind))
    df = _spans(df, "_t", "_tokens", TOKEN, 0)
    df = df.withColumn("_fixed", F.concat(*[F.col(f"_{k}") for k in PATTERNS]))
    df = df.withColumn("_tokens", F.filter("_tokens", lambda x: mean_ratio(x["value"], ratios)
                                           >= min_ratio))
    # Each block of tokens is compared only with the fixed matches that reach into its stretch.
    df = df.withColumn("_blocks", F.transform(
        F.sequence(F.lit(0), F.floor((F.size("_tokens") - 1) / BLOCK).cast("int")),
        lambda b: F.slice("_tokens", b * BLOCK + 1, BLOCK)))
    overlap = lambda y, start, end: (y["start"] < end) & (start < y["end"])
    df = df.withColumn("_near", F.when(F.size("_tokens") > 0, F.transform("_blocks", lambda p: F.struct(
        p.alias("tokens"), F.filter("_fixed", lambda y: overlap(
            y, F.get(p, F.lit(0))["start"], F.element_at(p, -1)["end"])).alias("fixed")))))
    free = F.flatten(F.transform("_near", lambda block: F.filter(
        block["tokens"], lambda x: ~F.exists(
            block["fixed"], lambda y: overlap(y, x["start"], x["end"])))))
    added = F.when(F.size("_tokens") > 0, ranked(free, MODEL_KIND)).otherwise(
        F.filter("_fixed", lambda x: F.lit(False)))
    names = F.array(*[F.lit(k) for k in kinds])
    return df.select(*others, F.transform(
        F.array_sort(F.concat("_fixed", added)), lambda x: F.struct(
            x["start"].alias("start"), x["end"].alias("end"),
            F.get(names, x["rank"]).alias("kind"), x["value"].alias("value"))).alias("secrets"))
