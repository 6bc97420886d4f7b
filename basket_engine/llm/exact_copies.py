"""Find texts that are equal once white space is gone, through Patricia tries.

Texts are dealt out by length and content hash. Each task inserts whole byte
strings into compressed radix tries whose terminal nodes hold the best copy
seen, so two texts are one only if every byte agrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
TRIE_BYTES = 32 << 20     # a trie this large is handed on at the next change of key
BUFFER_BYTES = 32 << 20   # distinct texts held while copies within one task are merged
BATCH_ROWS = 2_000

DIGESTS = "row_id {id}, chars long, text_sha256 binary"
COPIES = ("text_sha256 binary, content binary, chars long, row_id {id}, copies long")
OWNERS = "text_sha256 binary, keep_id {id}, keep_chars long, group_size long"


class RadixTrie:
    """A compressed trie over byte strings with one value at each terminal node."""

    def __init__(self) -> None:
        self.root = [b"", {}, None]
        self.size = 0
        self.terminals: list[list] = []

    def terminal(self, key: bytes) -> list:
        """The node [label, children, value] at which ``key`` ends, made if missing."""
        node, at = self.root, 0
        while at < len(key):
            child = node[1].get(key[at])
            if child is None:
                child = node[1][key[at]] = [key[at:], {}, None]
                self.size += len(key) - at
                return child
            label = child[0]
            if not key.startswith(label, at):
                shared = _shared_length(label, key[at:at + len(label)])
                upper = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][key[at]] = child = upper
            at += len(child[0])
            node = child
        return node


def _shared_length(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by bisection over slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (chars, id) copies the one to keep: more characters, then the smaller id."""
    rank = lambda x: (-x[0], x[1] is None, x[1] if x[1] is not None else 0)
    return a if rank(a) <= rank(b) else b


def _content(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(None, WHITE_SPACE)


def text_digest(text: str) -> Column:
    """``text_sha256`` of a text column, as ``exact_copies`` gives it."""
    content = F.translate(F.coalesce(F.col(f"`{text}`"), F.lit("")), WHITE_SPACE.decode(), "")
    return F.sha2(content, 256)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[tuple] = []
    for row in rows:
        part.append(row)
        if len(part) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([len(t or "") for t in texts], pa.int64()),
             pa.array([hashlib.sha256(_content(t)).digest() for t in texts], pa.binary())],
            ["row_id", "chars", "text_sha256"])


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the copies met within one task, so that a very large group travels as few rows."""
    schema = None

    def merged() -> Iterator[tuple]:
        nonlocal schema
        held: dict[bytes, tuple] = {}
        size = 0
        for batch in batches:
            schema = pa.schema([("text_sha256", pa.binary()), ("content", pa.binary()),
                                ("chars", pa.int64()), ("row_id", batch.schema.field(0).type),
                                ("copies", pa.int64())])
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                content = _content(text)
                digest = hashlib.sha256(content).digest()
                mine, old = (len(text or ""), key), held.get(digest)
                if old:
                    held[digest] = (content, _better(old[1], mine), old[2] + 1)
                else:
                    held[digest] = (content, mine, 1)
                    size += len(content)
                if size > BUFFER_BYTES:
                    yield from ((d, c, *best, n) for d, (c, best, n) in held.items())
                    held, size = {}, 0
        yield from ((d, c, *best, n) for d, (c, best, n) in held.items())

    rows = merged()
    first = next(rows, None)
    if first is not None:
        def again():
            yield first
            yield from rows
        yield from _batches(again(), schema)


def _trie_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owners of all texts of one partition, whose rows come in order of length and hash.

    Once a trie is full, its subtrees are complete at the next change of
    (length, hash): no later string can end in them, so they are given out and
    memory is freed.
    """
    schema = None

    def owners() -> Iterator[tuple]:
        nonlocal schema
        trie, last = RadixTrie(), None
        for batch in batches:
            schema = pa.schema([("text_sha256", pa.binary()),
                                ("keep_id", batch.schema.field("row_id").type),
                                ("keep_chars", pa.int64()), ("group_size", pa.int64())])
            columns = [batch[c].to_pylist() for c in
                       ("size", "hash", "content", "text_sha256", "chars", "row_id", "copies")]
            for size, code, content, digest, chars, row_id, copies in zip(*columns):
                if trie.size > TRIE_BYTES and (size, code) != last:
                    yield from ((d, b[1], b[0], n) for d, b, n in (t[2] for t in trie.terminals))
                    trie = RadixTrie()
                last = (size, code)
                node = trie.terminal(content)
                if node[2] is None:
                    node[2] = (digest, (chars, row_id), copies)
                    trie.terminals.append(node)
                else:
                    node[2] = (digest, _better(node[2][1], (chars, row_id)), node[2][2] + copies)
        yield from ((d, b[1], b[0], n) for d, b, n in (t[2] for t in trie.terminals))

    rows = owners()
    first = next(rows, None)
    if first is not None:
        def again():
            yield first
            yield from rows
        yield from _batches(again(), schema)


def exact_copies(docs: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Say for every row which copy of its text stays.

    Texts are equal when they agree after all ASCII white space is deleted; null
    counts as empty. The copy with the most code points stays, then the one
    with the smallest id, and a null id only if no copy has another. Returns
    one row per input row: the id, ``keep_id``, ``group_size`` (rows of the
    group, repeated ones included), ``kept`` and ``text_sha256`` of the text
    without white space. Rows that repeat both id and length share one fate.
    Other columns are not read; an empty table gives an empty result.
    """
    kind = docs.schema[row_id].dataType.simpleString()
    read = docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`"))
    owners = (read.mapInArrow(_merge_copies, COPIES.format(id=kind))
              .withColumn("size", F.octet_length("content"))
              .withColumn("hash", F.xxhash64("content"))
              .repartition("size", "hash").sortWithinPartitions("size", "hash")
              .mapInArrow(_trie_owners, OWNERS.format(id=kind)))
    rows = read.mapInArrow(_digests, DIGESTS.format(id=kind))
    return rows.join(owners, "text_sha256").select(
        F.col("row_id").alias(row_id), "keep_id", "group_size",
        (F.col("row_id").eqNullSafe(F.col("keep_id"))
         & (F.col("chars") == F.col("keep_chars"))).alias("kept"),
        F.lower(F.hex("text_sha256")).alias("text_sha256"))
