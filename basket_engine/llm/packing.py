"""Tokenize documents and pack them into as few fixed-length sequences as possible.

A configuration is a multiset of piece lengths that fits one sequence. The
linear program that covers the histogram of lengths with as few configurations
as possible is solved by multiplicative weights: a knapsack over the lengths
finds the configurations worth most at the current weights, and lengths that they
cover lose weight. The configurations are rounded to whole sequences and the
program is solved again for what is left; the last few pieces, which fill no
sequence, go in by best fit, longest first. All this happens on at most
``capacity`` counts; Spark then gives each piece the place that the rank of its
length decides.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basket_engine.session import ensure_checkpoint_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPACITY = 2048
ROUNDS = 30
STEP = 0.3                # how fast covered lengths lose value
NEARLY_BEST = 0.98
CACHED_WORDS = 1 << 17
LONG_SPACE = 100_000
SALTS, FULL_SALTS = 64, 4096  # groups in which pieces of one length are numbered
ROWS = 256                # documents turned into Python strings at a time
ARRAY_BYTES = 4 << 20
# How byte-level BPE vocabularies part a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _WordIds(dict):
    """Ids, as 32-bit numbers in bytes, of words with one space before them."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids


class TextEncoder:
    """Byte-level BPE ids of whole texts.

    Reads the vocabulary of a ``tokenizers`` file and gives the ids that
    library gives: where a text holds the string of an added token, such as
    ``<|endoftext|>``, that token's id stands, and the text around it is
    encoded apart. A space before a visible character always starts a new
    part, so words can be looked up one by one. Texts with white space of more
    than ``LONG_SPACE`` characters in a row, on which the quicker encoder fails,
    go to the library itself.
    """

    def __init__(self, path: str) -> None:
        import tiktoken
        self._path = path
        with open(path, encoding="utf-8") as f:
            model = json.load(f)
        self._added = {t["content"]: array("I", [t["id"]]).tobytes() for t in model["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._parts = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        # The file writes each byte as one visible character: itself where that is
        # printable in Latin-1, otherwise the next free one from U+0100.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in model["model"]["vocab"].items() if token not in self._added}
        self._encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks,
                                           special_tokens={})
        self._words = _WordIds(self._encode)

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self._path)

    def _encode(self, text: str) -> bytes:
        if len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE
                                          for m in re.finditer(r"\s+", text)):
            return array("I", self._library.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers in machine (little-endian) order."""
        first, *rest = self._parts.split(text)  # then an added token and a text by turns
        return self._encode_plain(first) + b"".join(
            self._encode_plain(part) if i % 2 else self._added[part] for i, part in enumerate(rest))

    def _encode_plain(self, text: str) -> bytes:
        if re.search(r" \s", text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self._encode(first) + b"".join(map(self._words.__getitem__, rest))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY,
                 row_id: str = "doc_id", text: str = "text", end_id: int = 0) -> DataFrame:
    """Token ids of every whole text and a closing ``end_id``, cut only where too long.

    Returns (row_id, piece, start, length, ids): pieces are numbered from 0,
    ``start`` counts the document's ids before the piece, ``ids`` are unsigned
    little-endian 32-bit numbers. All pieces of a cut document are
    ``capacity`` long but the first, which may be shorter. Null counts as an
    empty text, which still has its closing id. ``tokenizer`` is the path of a
    vocabulary file present on every worker; by default the one in the folder
    that TOKENIZER_DIR names.
    """
    path = tokenizer or default_tokenizer()
    kind = docs.schema[row_id].dataType.simpleString()
    closing = array("I", [end_id]).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(path).encode
        for batch in (whole.slice(i, ROWS) for whole in batches
                      for i in range(0, whole.num_rows, ROWS)):
            names, rows, size = batch.schema.field(0).type, [], 0

            def packed() -> pa.RecordBatch:
                columns = list(zip(*rows))
                kinds = [names, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                return pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)],
                    ["row_id", "piece", "start", "length", "ids"])

            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(value or "") + closing
                total = len(ids) // 4
                start, piece = 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    rows.append((key, piece, start, length, ids[4 * start:4 * (start + length)]))
                    start, piece = start + length, piece + 1
                size += len(ids)
                if size > ARRAY_BYTES:
                    yield packed()
                    rows, size = [], 0
            if rows:
                yield packed()

    return (docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`"))
            .mapInArrow(cut, f"row_id {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("row_id", row_id))


def _knapsack(values: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Greatest total value for every room up to ``capacity``, and the piece to put in first.

    Of pieces equally good the longest goes first; -1 leaves a token of the room empty.
    """
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        n = fitting[room]
        if n:
            totals = (best[room - lengths[:n]] + values[:n])[::-1]
            i = int(totals.argmax())
            if totals[i] > best[room]:
                best[room], choice[room] = totals[i], n - 1 - i
    return best, choice


def _contents(choice: np.ndarray, lengths: np.ndarray, room: int) -> Counter:
    """The pieces that the knapsack puts into ``room``."""
    found = Counter()
    while room > 0:
        length = int(lengths[choice[room]]) if choice[room] >= 0 else 0
        if length:
            found[length] += 1
        room -= length or 1
    return found


def fractional_cover(histogram: dict[int, int], capacity: int,
                     rounds: int = ROUNDS) -> dict[tuple, float]:
    """Configurations and how often to use each, which together cover the histogram.

    A configuration is a tuple of (length, times), longest first. At first a piece
    is worth its length, so that full sequences are worth most. One knapsack a round
    then gives the best configuration around every length; those worth nearly as
    much as the best of all are used, and what they cover loses value.
    """
    lengths = np.array(sorted(histogram))
    needed = np.array([histogram[int(x)] for x in lengths], float)
    place = {int(x): i for i, x in enumerate(lengths)}
    covered, used = np.zeros(len(lengths)), Counter()
    for _ in range(rounds):
        share = covered / needed
        values = lengths / capacity * np.exp(-STEP * (share - share.min()))
        best, choice = _knapsack(values, lengths, capacity)
        worth = values + best[capacity - lengths]
        for i in np.flatnonzero(worth >= NEARLY_BEST * best[capacity]):
            config = _contents(choice, lengths, capacity - int(lengths[i]))
            config[int(lengths[i])] += 1
            times = min(needed[place[x]] / n for x, n in config.items()) / rounds
            for x, n in config.items():
                covered[place[x]] += n * times
            used[tuple(sorted(config.items(), reverse=True))] += times
    least = (covered / needed).min()
    scale = 1 / least if least >= 1 else 1.0
    return {config: times * scale for config, times in used.items()}


def _best_fit(left: dict[int, int], capacity: int) -> Counter:
    """Pack a histogram longest first, each piece where it leaves the least room."""
    open_bins: dict[int, list[list]] = {}  # room left -> [contents, how many sequences]
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            room = min((r for r in open_bins if r >= length), default=None)
            if room is None:
                room, contents, bins = capacity, (), count
            else:
                contents, bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
            each = min(room // length, count)
            full = min(bins, count // each)
            open_bins.setdefault(room - each * length, []).append(
                [(*contents, (length, each)), full])
            count -= full * each
            if contents and bins > full:
                open_bins.setdefault(room, []).append([contents, bins - full])
    done: Counter = Counter()
    for groups in open_bins.values():
        for contents, bins in groups:
            done[contents] += bins
    return done


def _filled(config: tuple) -> int:
    return sum(length * n for length, n in config)


def plan_sequences(histogram: dict[int, int],
                   capacity: int = CAPACITY) -> tuple[Counter, Counter]:
    """Configurations with whole numbers of sequences that hold exactly the histogram:
    those of the program, and those of the pieces that it leaves over.

    Each of the program's fullest configurations is used as often as it wants,
    rounded up, while its pieces last. The program is then solved again for the
    rest, until none is as full as at first. What is left goes in by best fit, from
    the solution on after which that takes the fewest sequences.
    """
    left = {x: n for x, n in histogram.items() if 0 < x < capacity and n}
    plan = Counter({((capacity, 1),): histogram[capacity]} if histogram.get(capacity) else {})
    found, fullest, fewest = (plan, Counter()), 0, math.inf
    while left:
        cover = fractional_cover(left, capacity)
        fullest = fullest or max(map(_filled, cover))
        before, plan = plan.total(), plan.copy()
        for config, times in sorted(cover.items(), key=lambda x: -x[1]):
            whole = min([math.ceil(times), *[left[x] // n for x, n in config]])
            if whole and _filled(config) == fullest:
                plan[config] += whole
                for x, n in config:
                    left[x] -= n * whole
        if plan.total() == before:
            break
        left = {x: n for x, n in left.items() if n}
        rest = _best_fit(left, capacity)
        if plan.total() + rest.total() <= fewest:
            found, fewest = (plan, rest), plan.total() + rest.total()
    return found


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, row_id: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces by their ``length``.

    Every sequence is filled from offset 0 without gaps and holds at most
    ``capacity``. Other columns pass through; each is written and shuffled once,
    so leave out those that nobody needs. Repeated rows get places of their own. An
    empty table gives an empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    # Long documents are mostly pieces of full length.
    salts = F.when(F.col("length") == capacity, FULL_SALTS).otherwise(SALTS)
    rows = pieces.withColumn("_salt", F.pmod(F.xxhash64(row_id, "piece"), salts)).checkpoint()
    counts = rows.groupBy("length", "_salt").count()
    before = Window.partitionBy("length").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # For each length, by rank of the piece: where runs of equal configurations begin.
    runs, used, sequence = [], Counter(), 0
    for config, times in sorted(sum(plan_sequences(histogram, capacity), Counter()).items()):
        at = 0
        for length, each in config:
            runs.append((length << 44 | used[length], sequence, at, each))
            used[length] += each * times
            at += length * each
        sequence += times
    table = np.array(sorted(runs), np.int64).reshape(-1, 4)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sizes, ranks = length.to_numpy(), rank.to_numpy()
        run = table[np.searchsorted(table[:, 0], sizes << 44 | ranks, side="right") - 1]
        step = ranks - (run[:, 0] & (1 << 44) - 1)
        return pd.DataFrame({"sequence_id": run[:, 1] + step // run[:, 3],
                             "offset": run[:, 2] + step % run[:, 3] * sizes})

    within = Window.partitionBy("length", "_salt").orderBy(row_id, "piece")
    return (rows.withColumn("_rank", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets.drop("count")), ["length", "_salt"])  # capacity x salts rows
            .withColumn("_place", place("length", F.col("_before") + F.col("_rank")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))
