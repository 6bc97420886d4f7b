"""Pack token sequences so that each costs about the same to train on.

Attention makes a long document dearer than several short ones with as many
tokens: a document of n tokens costs n plus a share of n squared. Documents go
longest first, each to the cheapest sequence with room for it. One that fits
nowhere is cut: it fills the roomiest sequence, and the rest waits its turn as a
shorter piece. Together the sequences have exactly as much room as there are
tokens, so nothing is padded: all are full, but for a few whose lengths are
smaller powers of two.

Only the number of pieces of each length matters for that plan. It treats equal
pieces and equal sequences as one, so it takes as long for billions of pieces as
for thousands; Spark then looks up each piece's place by the rank it has among
those of its length.
"""

from __future__ import annotations

import heapq
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basket_engine.llm.text_batches import Remembered, portions
from basket_engine.session import ensure_checkpoint_dir

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096
# A document of so many tokens spends as much on attention as on everything else.
EVEN_LENGTH = 12_288
RANKED_TOGETHER = 1_000   # pieces of one length that a task ranks, at least
RANKED_PARTS = 20_000
ARRAY_BYTES = 4 << 20
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordEncoder:
    """Ids of whole texts by a ``tokenizers`` file, without special tokens of its own.

    Where the vocabulary ignores case and white space, words are encoded apart
    and remembered. A mark after an ASCII letter or digit starts a new token, so
    a word's closing marks are looked up apart too. Texts that hold the string
    of an added token are encoded as a whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_file(path)
        self._added = [t.content.lower().encode()
                       for t in self._model.get_added_tokens_decoder().values()]
        self._apart = self._encode(b"Red\n 1 Red.") == b"".join(
            map(self._encode, (b"red", b"1", b"red", b".")))
        self._words = Remembered(self._word)

    def _word(self, word: bytes) -> bytes:
        if word.isalpha():  # ASCII letters only: one part, which needs no normalizing
            return array("I", [t.id for t in self._model.model.tokenize(word.decode())]).tobytes()
        stem = word.rstrip(MARKS)
        if stem != word and stem[-1:].isalnum():
            return self._words[stem] + self._words[word[len(stem):]]
        return self._encode(word)

    def _encode(self, text: bytes) -> bytes:
        return array("I", self._model.encode(text.decode(), add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit numbers in machine (little-endian) order."""
        given = text.encode()
        lowered = given.lower()
        if not self._apart or any(token in lowered for token in self._added):
            return self._encode(given)
        return b"".join(map(self._words.__getitem__, lowered.split()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def store_tokens(docs: DataFrame, path: str, tokenizer: str | None = None,
                 capacity: int = CAPACITY, row_id: str = "doc_id", text: str = "text",
                 end_id: int = 2) -> DataFrame:
    """Write the token ids of every whole text, with a closing ``end_id``, to ``path``.

    Returns the written table: (piece, row_id, doc_tokens, start, length,
    checksum, ids). Documents of more than ``capacity`` ids have several rows,
    all but the last of that length. ``piece`` is a number of its own for every
    row, ``start`` counts the document's ids before it, ``ids`` are unsigned
    little-endian 32-bit numbers and ``checksum`` is their CRC-32. Null counts as
    an empty text, which still has its closing id. ``tokenizer`` is the path of
    a vocabulary file present on every worker; by default the one in the folder
    that TOKENIZER_DIR names.
    """
    vocabulary = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    kind = docs.schema[row_id].dataType.simpleString()
    closing = array("I", [end_id]).tobytes()
    columns = f"row_id {kind}, doc_tokens long, start long, length long, ids binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, key_type = word_encoder(vocabulary).encode, None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield batch

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [key_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                              [c.split()[0] for c in columns.split(", ")])

        for keys, texts in portions(typed()):
            rows, size = [], 0
            for key, value in zip(keys, texts):
                ids = encode(value or "") + closing
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    rows.append((key, total, start, len(part) // 4, part))
                    size += len(part)
                    if size > ARRAY_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)

    pieces = (docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`")).mapInArrow(cut, columns)
              .select(F.monotonically_increasing_id().alias("piece"),
                      F.col("row_id").alias(row_id), "doc_tokens", "start", "length",
                      F.crc32("ids").alias("checksum"), "ids"))
    pieces.write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def sequence_cost(length: int, even_length: int = EVEN_LENGTH) -> int:
    """Cost of a document: in proportion to its length and to the square of it."""
    return length * (even_length + length)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY,
                   even_length: int = EVEN_LENGTH) -> np.ndarray:
    """Where the pieces of each length go, as runs of equal steps.

    A run (cut, length, rank, pieces, at, part, sequence, offset) says: of so
    many pieces of a length, from that rank on, the ``part`` tokens from ``at``
    on go to successive sequences, each at ``offset``. ``cut`` numbers the parts
    of a piece from 0.
    """
    total = sum(length * n for length, n in histogram.items())
    sizes = [(capacity, total // capacity)] + [
        (1 << bit, 1) for bit in reversed(range((total % capacity).bit_length()))
        if total % capacity >> bit & 1]
    # Sequences of equal content: cost, room, tokens so far, first sequence, how many.
    open_ = np.zeros((64, 5), np.int64)
    n_open, sequence = 0, 0
    for size, n in sizes:
        if n:
            open_[n_open] = 0, size, 0, sequence, n
            n_open, sequence = n_open + 1, sequence + n
    waiting = [(-length, 0, length, 0, n, 0) for length, n in histogram.items() if n]
    heapq.heapify(waiting)
    runs = []
    while waiting:
        shorter, cut, length, rank, count, at = heapq.heappop(waiting)
        while count:
            costs, rooms = open_[:n_open, 0], open_[:n_open, 1]
            fitting = np.flatnonzero(rooms >= -shorter)
            place = int(fitting[costs[fitting].argmin()]) if len(fitting) else int(rooms.argmax())
            cost, room, used, first, n = map(int, open_[place])
            part, taken = min(room, -shorter), min(n, count)
            runs.append((cut, length, rank, taken, at, part, first, used))
            if part < -shorter:
                heapq.heappush(waiting, (shorter + part, cut + 1, length, rank, taken, at + part))
            if taken < n:
                open_[place, 3:] = first + taken, n - taken
            else:
                n_open -= 1
                open_[place] = open_[n_open]
            if room > part:
                if n_open == len(open_):
                    open_ = np.concatenate([open_, np.zeros_like(open_)])
                open_[n_open] = (cost + sequence_cost(part, even_length), room - part, used + part,
                                 first, taken)
                n_open += 1
            rank, count = rank + taken, count - taken
    return np.array(runs, np.int64).reshape(-1, 8)


def place_by_cost(pieces: DataFrame, capacity: int = CAPACITY,
                  even_length: int = EVEN_LENGTH) -> DataFrame:
    """Give every token of ``pieces`` a place in sequences of ``capacity`` or less.

    Needs the columns ``piece``, different in every row, and ``length``, from 1
    to ``capacity``. Returns all columns, once for each part that a piece is cut
    into, with ``at`` and ``part`` (tokens of the piece before the part and in
    it), ``sequence_id`` and ``offset``. Every sequence is filled from offset 0
    without gaps, to ``capacity`` or to a smaller power of two. Equal pieces are
    told apart by ``piece`` alone. Large columns are better joined afterwards.
    An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = plan_sequences(counts, capacity, even_length)
    # Pieces of one length are ranked in groups by a hash, so a common length needs no single task.
    together = max(RANKED_TOGETHER, sum(counts.values()) // RANKED_PARTS)
    split = spark.createDataFrame([(x, 1 + n // together) for x, n in counts.items()],
                                  "length long, _groups int")
    rows = (pieces.join(F.broadcast(split), "length")  # at most ``capacity`` rows
            .withColumn("_group", F.pmod(F.xxhash64("piece"), F.col("_groups"))).drop("_groups"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("length", "_group").count().select(
        "length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("piece")
    # At most ``capacity`` + RANKED_PARTS rows.
    ranked = (rows.withColumn("_rank", F.row_number().over(within) - 1)
              .join(F.broadcast(starts), ["length", "_group"])
              .withColumn("_rank", F.col("_before") + F.col("_rank")))

    # Runs of the first parts, of the second parts and so on, each in order of length and rank.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    levels = np.split(runs[:, 1:], np.flatnonzero(np.diff(runs[:, 0])) + 1) if len(runs) else []
    columns, added = pieces.columns, ["at", "part", "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(c).to_numpy() for c in ("length", "_rank"))
            given = batch.select(columns)
            for level in levels:
                run = level[np.searchsorted(level[:, 0] << 44 | level[:, 1], lengths << 44 | ranks,
                                            side="right") - 1]
                step = ranks - run[:, 1]
                hit = np.flatnonzero((run[:, 0] == lengths) & (step >= 0) & (step < run[:, 2]))
                at, part, sequence, offset = run[hit, 3:].T
                yield pa.RecordBatch.from_arrays(
                    [*given.take(pa.array(hit)).columns,
                     *map(pa.array, (at, part, sequence + step[hit], offset))],
                    [*columns, *added])

    schema = reduce(lambda known, name: known.add(name, "long"), added,
                    StructType(list(pieces.schema.fields)))
    return ranked.select(*columns, "_rank").mapInArrow(place, schema)
