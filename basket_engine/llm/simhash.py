"""Near-duplicate texts: 64-bit SimHash fingerprints linked through Golay codes.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word is
at most 3 bits from exactly one of them. Two words that differ in one bit meet
again at a common codeword if each looks at those within 4 bits. A fingerprint
is cut into four segments of 16 bits, each padded to 23. When two fingerprints
differ in at most 3 bits, three segments differ in at most one bit each, and of
those three at least one agrees. So the codewords of three segments make a key,
and one segment at a time also offers its further codewords:
any two such fingerprints share a key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket_engine.llm.components import connected_components
from basket_engine.session import ensure_checkpoint_dir

SEED = 42
SHINGLE = 3
MAX_DISTANCE = 3
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which divides x^23 + 1
SEGMENTS, SEGMENT_BITS = 4, 16
SMALL_GROUP = 32
ROWS = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles; 0 without words.

    Only A-Z are lower-cased and only ASCII white space parts words. A bit is
    set when more than half of the shingles' XXH64 hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), []
    at = -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    size = min(shingle, len(words))
    starts = [0, *[e + 1 for e in ends[:-1]]]
    code = xxhash.xxh64_intdigest
    hashes = np.fromiter((code(line[a:b], SEED) for a, b in zip(starts, ends[size - 1:])),
                         np.uint64, len(words) - size + 1)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), ROWS):
        part = hashes[i:i + ROWS].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


@lru_cache(maxsize=1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """(syndrome of every 23-bit tail step, error patterns by syndrome).

    Row ``s`` of the second table holds the error patterns of up to 4 bits with
    syndrome ``s``, the lightest first, its blanks filled with the lightest.
    """
    steps = np.zeros(23, np.int64)
    for bit in range(23):
        value = 1 << bit
        for high in range(22, 10, -1):
            if value >> high & 1:
                value ^= GENERATOR << (high - 11)
        steps[bit] = value
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= int(steps[bit])
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    width = max(map(len, patterns))
    return steps, np.array([p + p[:1] * (width - len(p)) for p in patterns], np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """12-bit codeword numbers within 4 bits of each word: the nearest, then the others.

    Words with fewer neighbours repeat the nearest one.
    """
    steps, patterns = _golay()
    syndromes = np.zeros(len(words), np.int64)
    for bit in range(23):
        syndromes ^= np.where(words >> bit & 1, steps[bit], 0)
    return (words[:, None] ^ patterns[syndromes]) >> 11


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``prints``, key) pairs such that prints up to 3 bits apart share a key."""
    near = [near_codewords((prints >> np.uint64(i * SEGMENT_BITS)).astype(np.int64) & 0xFFFF)
            for i in range(SEGMENTS)]
    width = near[0].shape[1]
    owners, keys = [], []
    rows = np.arange(len(prints))
    for left_out in range(SEGMENTS):
        used = [near[i] for i in range(SEGMENTS) if i != left_out]
        nearest = sum(part[:, 0] << 12 * i for i, part in enumerate(used))
        owners.append(rows)
        keys.append(nearest | left_out << 36)
        for i, part in enumerate(used):
            for j in range(1, width):
                other = np.flatnonzero(part[:, j] != part[:, 0])
                owners.append(other)
                keys.append((nearest[other] ^ (part[other, 0] ^ part[other, j]) << 12 * i)
                            | left_out << 36)
    return np.concatenate(owners), np.concatenate(keys)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _tree_links(prints: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join each component of one group, one fewer than its prints."""
    left = prints
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            here = front.pop()
            near = _distance(left, here) <= most
            found = left[near]
            if len(found):
                yield np.full(len(found), here), found
                front.extend(found)
                left = left[~near]


def _links(keys: np.ndarray, prints: np.ndarray,
           most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links between prints of equal key, from rows sorted by key."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.concatenate([starts, [len(keys)]]))
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        yield from _tree_links(np.unique(prints[start:start + size]), most)
    small = np.repeat((sizes <= SMALL_GROUP) & (sizes > 1), sizes)
    keys, prints = keys[small], prints[small]
    for step in range(1, SMALL_GROUP):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        a, b = prints[:-step][same], prints[step:][same]
        near = _distance(a, b) <= most
        yield a[near], b[near]


def _as_signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def simhash_fingerprints(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE) -> DataFrame:
    """Columns (row_id, print): the fingerprint of each whole text, as a signed 64-bit number."""
    kind = docs.schema[row_id].dataType.simpleString()

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = np.fromiter((fingerprint(t, shingle) for t in batch.column(1).to_pylist()),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), _as_signed(codes)],
                                             ["row_id", "print"])

    return docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`")).mapInArrow(
        prints, f"row_id {kind}, print long")


def fingerprint_links(prints: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``most`` (3 or fewer) bits apart.

    ``prints`` has the column ``print`` without repeats. Small groups of equal
    key give every link. In larger ones each fingerprint is compared with those
    not yet reached, which gives the same components from fewer links than
    fingerprints.
    """
    if not 0 <= most <= MAX_DISTANCE:
        raise ValueError(f"the keys find fingerprints up to {MAX_DISTANCE} bits apart")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy().view(np.uint64)
            for at in range(0, len(values), ROWS):
                part = values[at:at + ROWS]
                owners, found = fingerprint_keys(part)
                for i in range(0, len(found), ROWS):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found[i:i + ROWS]), _as_signed(part[owners[i:i + ROWS]])],
                        ["key", "print"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def found(keys: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
            pairs = [p for p in _links(keys, values, most) if len(p[0])]
            if pairs:
                a, b = (np.concatenate(side) for side in zip(*pairs))
                a, b = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
                yield pa.RecordBatch.from_arrays([_as_signed(a), _as_signed(b)], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append((batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)))
            if held[0][0][0] == held[-1][0][-1]:
                continue  # the group may go on in the next batch
            keys, values = (np.concatenate(side) for side in zip(*held))
            cut = np.searchsorted(keys, keys[-1])
            yield from found(keys[:cut], values[:cut])
            held = [(keys[cut:], values[cut:])]
        if held:
            yield from found(*(np.concatenate(side) for side in zip(*held)))

    return (prints.select("print").mapInArrow(keys, "key long, print long")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(links, "a long, b long").distinct())


def near_copies(docs: DataFrame, row_id: str = "doc_id", text: str = "text",
                shingle: int = SHINGLE, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of few differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links reach, its own
    included. Null and blank texts have fingerprint 0 and are linked like any
    other. Null ids take part in links but never name a component unless all
    its ids are null. Repeated rows stay; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = simhash_fingerprints(docs, row_id, text, shingle).checkpoint()
    prints = rows.groupBy("print").agg(F.min("row_id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(prints, max_distance))
    rooted = (prints.join(roots, prints["print"] == roots["node"], "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (rows.join(rooted.join(smallest, "root").select("print", "component_id"), "print")
            .select(F.col("row_id").alias(row_id), F.lower(F.lpad(F.hex("print"), 16, "0"))
                    .alias("fingerprint"), "component_id"))
