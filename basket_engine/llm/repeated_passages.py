"""Remove passages that an earlier document has, found through super-k-mers.

A window is a run of consecutive words. Its minimiser is the smallest hash of
the short word runs inside it, and neighbouring windows mostly share one. Such
windows travel together, as one packed string, to the bucket of their
minimiser: a string of r windows has r + 49 words instead of 50 r. Equal
windows have equal minimisers, so each bucket can sort its windows and knows
every document in which they start. A bucket too large for memory, such as that
of a phrase in most documents, hands its windows on one by one, and Spark
aggregates them by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket_engine.operators.joins import bounded_broadcast
from basket_engine.session import ensure_checkpoint_dir

WINDOW = 50
SEED_WORDS = 6            # words in the runs that minimisers are taken from
CACHED_WORDS = 1 << 18
BUCKET_BYTES = 4 << 20    # words sorted at a time, cut where the minimiser changes
LARGE_BUCKET = 4          # times that size, from which one minimiser's windows are handed on
STRINGS = 4_096
MAX_BROADCAST = 200_000   # documents with something to cut; with more, texts are shuffled once
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that they have inverses modulo 2^64


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = code
        return code


def _hashes(words: list[bytes], known: _WordHashes) -> np.ndarray:
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _run_hashes(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """Polynomial hash of every run of ``size`` consecutive word hashes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _powers(base, len(words)))])
    runs = sums[size:] - sums[:-size]
    return runs * _powers(pow(base, -1, 1 << 64), len(runs))


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, by doubling."""
    done = 1
    while 2 * done <= size:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - size + done], values[size - done:]) if size > done else values


def super_kmers(words: np.ndarray, window: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """(first window, number of windows, minimiser) of each run of windows with one minimiser."""
    seeds = _run_hashes(words, seed_words, BASES[0])
    seeds = seeds ^ (seeds >> np.uint64(32))
    lowest = _sliding_minimum(seeds * np.uint64(BASES[1]), window - seed_words + 1)
    starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
    return starts, np.diff(np.concatenate([starts, [len(lowest)]])), lowest[starts]


def _cut(batches: Iterator[pa.RecordBatch], window: int, seed_words: int,
         with_words: bool) -> Iterator[pa.RecordBatch]:
    """One row for each packed string: with its words, merged by content, or with its place."""
    hashes = _WordHashes()
    for batch in batches:
        kind = batch.schema.field(0).type
        places: list[tuple] = []
        strings: dict[bytes, list] = {}
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parts = _words(text)
            if len(parts) < window or key is None:
                continue
            words = _hashes(parts, hashes)
            for start, count, lowest in zip(*(x.tolist() for x in super_kmers(
                    words, window, seed_words))):
                packed = b" ".join(parts[start:start + count + window - 1])
                if not with_words:
                    places.append((xxhash.xxh3_128_digest(packed), key, start))
                elif packed in strings:
                    held = strings[packed]
                    held[2], held[3] = min(held[2], key), max(held[3], key)
                else:
                    strings[packed] = [lowest - (1 << 63), packed, key, key]
        rows = list(strings.values()) if with_words else places
        kinds = ([("minimiser", pa.int64()), ("words", pa.binary()),
                  ("first_id", kind), ("last_id", kind)] if with_words
                 else [("digest", pa.binary()), ("row_id", kind), ("start", pa.int64())])
        for at in range(0, len(rows), STRINGS):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, (_, k) in zip(zip(*rows[at:at + STRINGS]), kinds)],
                [n for n, _ in kinds])


def _windows(packed: list[bytes], window: int, known: _WordHashes) -> tuple[np.ndarray, ...]:
    """String, place in it and two hashes of every window of packed strings."""
    lengths = np.array([p.count(b" ") + 1 for p in packed])
    words = _hashes(b" ".join(packed).split(), known)
    begins = np.cumsum(lengths) - lengths
    windows = lengths - window + 1
    owner = np.repeat(np.arange(len(packed)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[owner] + inside
    return owner, inside, *(_run_hashes(words, window, base)[at] for base in BASES)


def _single_windows(strings: list[tuple], window: int, known: _WordHashes) -> Iterator[tuple]:
    """Every window as a row of its own: (digest, place, 1, smallest id, largest id, two hashes)."""
    packed, first_ids, last_ids = zip(*strings)
    digests = [xxhash.xxh3_128_digest(p) for p in packed]
    owner, inside, one, two = _windows(packed, window, known)
    for i, at, *hashes in zip(owner.tolist(), inside.tolist(), one.view(np.int64).tolist(),
                              two.view(np.int64).tolist()):
        yield digests[i], at, 1, first_ids[i], last_ids[i], *hashes


def _earlier(strings: list[tuple], window: int, known: _WordHashes) -> Iterator[tuple]:
    """(digest, first window, windows, smallest id) where a string's window has an earlier owner.

    Padded with nulls to the columns of ``_single_windows``.
    """
    packed, first_ids, last_ids = zip(*strings)
    owner, inside, one, two = _windows(packed, window, known)
    order = np.lexsort((two, one))
    one, two = one[order], two[order]
    new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
    first = np.array(first_ids)[owner]
    lowest = np.empty_like(first)
    lowest[order] = np.repeat(np.minimum.reduceat(first[order], np.flatnonzero(new)),
                              np.diff(np.concatenate([np.flatnonzero(new), [len(order)]])))
    useful = lowest < np.array(last_ids)[owner]
    breaks = np.concatenate([[True], (owner[1:] != owner[:-1]) | (lowest[1:] != lowest[:-1])])
    starts = np.flatnonzero(breaks)
    counts = np.diff(np.concatenate([starts, [len(owner)]]))
    for i, n in zip(starts[useful[starts]].tolist(), counts[useful[starts]].tolist()):
        yield (xxhash.xxh3_128_digest(packed[owner[i]]), int(inside[i]), n, lowest[i].item(),
               None, None, None)


def _unshared(strings: list[tuple]) -> bool:
    """Whether one document alone has windows with the minimiser of ``strings``.

    Equal windows have equal minimisers, so none of these can repeat elsewhere."""
    return len(strings) == 1 and strings[0][1] == strings[0][2]


def passage_owners(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Columns (row_id, first_word, last_word): words that an earlier document's passage covers.

    A window counts when the same words also start in a document with a smaller
    id. Ranges of one document may touch or overlap. Documents under
    ``window`` words, null texts and null ids have none.
    """
    kind = docs.schema[row_id].dataType.simpleString()
    seed_words = min(SEED_WORDS, window)
    read = docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`"))

    def sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last, begin, large, known = 0, None, 0, False, _WordHashes()
        names = ["digest", "at", "windows", "first_id", "last_id", "one", "two"]

        def found() -> Iterator[pa.RecordBatch]:
            rows = (_single_windows if large else _earlier)(held, window, known)
            for some in batched(rows, STRINGS):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*some), kinds)], names)

        for batch in batches:
            kind = batch.schema.field("first_id").type
            kinds = [pa.binary(), pa.int64(), pa.int64(), kind, kind, pa.int64(), pa.int64()]
            columns = [batch[c].to_pylist() for c in ("minimiser", "words", "first_id", "last_id")]
            for minimiser, *string in zip(*columns):
                if minimiser != last:
                    if not large and _unshared(held[begin:]):
                        size -= len(held.pop()[0])
                    if held and (large or size > bucket_bytes):
                        yield from found()
                        held, size = [], 0
                    large, begin = False, len(held)
                elif size > LARGE_BUCKET * bucket_bytes:
                    large = True
                    yield from found()
                    held, size = [], 0
                last = minimiser
                if held and held[-1][0] == string[0]:  # the same string from another task
                    old = held[-1]
                    held[-1] = (old[0], min(old[1], string[1]), max(old[2], string[2]))
                else:
                    held.append(tuple(string))
                    size += len(string[0])
        if held:
            yield from found()

    strings = read.mapInArrow(
        lambda batches: _cut(batches, window, seed_words, True),
        f"minimiser long, words binary, first_id {kind}, last_id {kind}")
    places = read.mapInArrow(lambda batches: _cut(batches, window, seed_words, False),
                             f"digest binary, row_id {kind}, start long")
    found = (strings.repartition("minimiser").sortWithinPartitions("minimiser", "words")
             .mapInArrow(sort_windows, f"digest binary, at long, windows long, first_id {kind}, "
                                       f"last_id {kind}, one long, two long").checkpoint())
    single = found.filter("one IS NOT NULL")
    owners = single.groupBy("one", "two").agg(F.min("first_id").alias("owner"))
    late = (single.join(owners, ["one", "two"]).filter("owner < last_id")
            .select("digest", "at", "windows", F.col("owner").alias("first_id")))
    earlier = found.filter("one IS NULL").select(late.columns).unionByName(late)
    first = F.col("start") + F.col("at")
    return (places.join(earlier, "digest").filter(F.col("first_id") < F.col("row_id"))
            .select(F.col("row_id").alias(row_id), first.alias("first_word"),
                    (first + F.col("windows") + window - 2).alias("last_word")))


def drop_repeated_passages(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                           window: int = WINDOW, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Texts without the words that an earlier document's passages cover.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``text``, the words that stay joined by one space. Words are parted by
    ASCII white space. Null counts as an empty text. Rows that repeat an id
    are judged as one document, each cut where any of them is. Other columns
    are not read; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kind = docs.schema[row_id].dataType.simpleString()
    ranges = (passage_owners(docs, row_id, text, window, bucket_bytes).groupBy(row_id)
              .agg(F.flatten(F.collect_set(F.array("first_word", "last_word"))).alias("covered")))
    ranges = bounded_broadcast(ranges.checkpoint(), MAX_BROADCAST)
    joined = docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`")).join(ranges, row_id, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, covered in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = _words(value)
                stay = words
                if covered:
                    edges = np.zeros(len(words) + 1, np.int64)
                    ends = np.array(covered).reshape(-1, 2)
                    ends = ends[ends[:, 1] < len(words)]
                    np.add.at(edges, ends[:, 0], 1)
                    np.add.at(edges, ends[:, 1] + 1, -1)
                    free = np.cumsum(edges[:-1]) == 0
                    stay = [words[i] for i in np.flatnonzero(free)]
                rows.append((len(words), len(words) - len(stay),
                             b" ".join(stay).decode("utf-8", "replace")))
            if rows:
                n_words, n_removed, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                    ["row_id", "n_words", "n_removed", "text"])

    return (joined.mapInArrow(cut, f"row_id {kind}, n_words long, n_removed long, text string")
            .withColumnRenamed("row_id", row_id))
