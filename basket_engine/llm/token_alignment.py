"""Line up the tokens that two vocabularies make of the same text.

Both token sequences cover the same bytes. Every token points to the token of
the other side that reaches farthest right among those it overlaps, and to
itself where none reaches beyond its own end. Following pointers of pointers,
twice as far in each round, leads every token to the last one of its group: the
smallest stretch of text that both sides cut at either end. Both sides start a
new token at every word, so a word's groups are the same wherever it stands: the
tokens of all words that a task meets for the first time take these steps
together, as arrays, and a text's groups are those of its words.

Where two tokens end together, they are linked. How often a pair of ids is
linked in the whole corpus tells which id of one vocabulary stands for which of
the other. Of two tokens that end together the shorter one's bytes end the
longer one's, so there are at most as many pairs as the vocabularies have
bytes, and their counts fit every worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket_engine.llm.text_batches import CHARACTERS, portions

FIRST_FILE, SECOND_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Both kinds of vocabulary start a new token at a single space before a visible character.
WORD_START = re.compile(r"(?<! ) (?=\S)")
# What byte-level vocabularies part a text into before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 1_000
WORDS = 1 << 19            # words whose groups a task remembers
WORD_CHARACTERS = 1 << 24  # and their length in all


class ByteLevelTokens:
    """Tokens of a byte-level BPE file; strings of added tokens count as plain text."""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer
        self._model = Tokenizer.from_file(path)
        self._model.encode_special_tokens = True
        # The file writes each byte as one visible character: itself where that is
        # printable in Latin-1, otherwise the next free one from U+0100.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = sorted(set(range(256)) - set(visible))
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        added = self._model.get_added_tokens_decoder()
        self.bytes = [b""] * self._model.get_vocab_size()
        for token, i in self._model.get_vocab().items():
            if i not in added:
                self.bytes[i] = bytes(map(byte.__getitem__, token))
        self._words = Encoding("words", pat_str=SPLIT, special_tokens={}, mergeable_ranks={
            token: i for i, token in enumerate(self.bytes) if i not in added})
        self.lengths = np.array([*map(len, self.bytes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has."""
        # The quicker library gives the same ids, but fails on very long runs of white space.
        if max(map(len, texts), default=0) >= LONG_WORD or any(t[1:2].isspace() for t in texts):
            return _flat([self._model.encode(t, add_special_tokens=False).ids for t in texts])
        ids = np.array(self._words.encode_ordinary("".join(texts)), np.int64)
        ends = np.cumsum([len(text.encode()) for text in texts])
        closed = np.searchsorted(np.cumsum(self.lengths[ids]), ends, side="right")
        return ids, np.diff(closed, prepend=0)


class PieceTokens:
    """Tokens of a SentencePiece file, which puts a space before the text itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        self.bytes = [bytes([int(p[3:5], 16)]) if self._model.is_byte(i)
                      else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.lengths = np.array([*map(len, self.bytes)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and how many each has."""
        return _flat(self._model.encode([t[1:] for t in texts], num_threads=1))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, counts.sum()), counts


@lru_cache(maxsize=4)
def vocabulary(path: str) -> ByteLevelTokens | PieceTokens:
    return PieceTokens(path) if path.endswith(".model") else ByteLevelTokens(path)


def windows(text: str, size: int = CHARACTERS) -> Iterator[str]:
    """A text with a space before it, cut at words where it is very long."""
    text, start = " " + text, 0
    while len(text) - start > size:
        cut = WORD_START.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def group_tokens(first_ends: np.ndarray, second_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group numbers of the tokens on both sides, from where each token ends.

    Ends are increasing and both sides end at the same place.
    """
    n = len(first_ends)
    itself = np.arange(n + len(second_ends))
    last_second = np.searchsorted(second_ends, first_ends)
    last_first = np.searchsorted(first_ends, second_ends)
    farthest = np.concatenate([n + last_second, np.where(
        first_ends[last_first] > second_ends, last_first, itself[n:])])
    while True:
        farther = farthest[farthest]
        if np.array_equal(farther, farthest):
            break
        farthest = farther
    closing = farthest == itself              # one token of each group, on the second side
    number = np.cumsum(closing) - 1
    return number[farthest[:n]], number[farthest[n:]]


class AlignedWords(dict):
    """Numbers of the words met so far, and the groups of their tokens.

    After :meth:`align`, ``sizes`` has tokens on both sides and groups of each
    word, ``written`` its groups as text if that is wanted, and ``pairs`` the two
    ids that end each group, for one word after another. Words that the ids of a
    side don't spell byte for byte are not ``spelled`` and have no tokens.
    """

    def __init__(self, first: str, second: str, writes: bool = True) -> None:
        super().__init__()
        self.writes = writes
        self.sides = vocabulary(first), vocabulary(second)
        size = max(len(side.bytes) for side in self.sides)
        self.marked = [f"{i}{mark}" for i in range(size) for mark in ",|;"]
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.characters = 0
        self.written: list[str] = []
        self.spelled = np.empty(0, bool)
        self.sizes = np.empty((0, 3), np.int64)
        self.pairs = np.empty(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        self.characters += len(word)
        return number

    @property
    def full(self) -> bool:
        return len(self) > WORDS or self.characters > WORD_CHARACTERS

    def numbers(self, text: str | None) -> np.ndarray:
        """The words of a text by number; none if it is null or empty."""
        found = []
        for window in windows(text) if text else ():
            first, *words = WORD_START.split(window)
            # What comes before the first word starts with a space, which no word does.
            found.append(np.fromiter(map(self.__getitem__, [first, *words] if first else words),
                                     np.int64))
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def align(self) -> None:
        """Find the groups of all words that are new since the last call."""
        texts = [word if word[0] == " " else " " + word for word in self.new]
        self.new = []
        given = [text.encode() for text in texts]
        ids, counts = zip(*[side.encode(texts) for side in self.sides])
        spelled = np.logical_and(*[_spelled(side, i, n, given)
                                   for side, i, n in zip(self.sides, ids, counts)])
        if not spelled.all():
            ids = [i[np.repeat(spelled, n)] for i, n in zip(ids, counts)]
            counts = [np.where(spelled, n, 0) for n in counts]
        groups = group_tokens(*[np.cumsum(side.lengths[i]) for side, i in zip(self.sides, ids)])
        last = [np.flatnonzero(np.diff(g, append=-1)) for g in groups]
        if self.writes:
            self.written += self._write(ids, counts, groups, last)
        closed = np.searchsorted(last[0], np.cumsum(counts[0]))
        self.sizes = np.concatenate([self.sizes, np.stack([*counts, np.diff(closed, prepend=0)], 1)])
        self.spelled = np.concatenate([self.spelled, spelled])
        self.pairs = np.concatenate([self.pairs, ids[0][last[0]] << 32 | ids[1][last[1]]])

    def _write(self, ids, counts, groups, last) -> list[str]:
        """Every word's groups: the first side's ids, a bar, then the second's."""
        tokens = np.empty(sum(map(len, ids)), np.int64)
        marks = [np.zeros(len(i), np.int64) for i in ids]
        marks[0][last[0]], marks[1][last[1]] = 1, 2
        earlier = np.concatenate([[0], last[1] + 1]), last[0] + 1   # tokens of the other side
        for i, mark, group, before in zip(ids, marks, groups, earlier):
            tokens[np.arange(len(i)) + before[group]] = 3 * i + mark
        marked = [*map(self.marked.__getitem__, tokens.tolist())]
        cuts = [0, *np.cumsum(counts[0] + counts[1]).tolist()]
        return ["".join(marked[i:j]) for i, j in zip(cuts, cuts[1:])]


def _spelled(side: ByteLevelTokens | PieceTokens, ids: np.ndarray, counts: np.ndarray,
             given: list[bytes]) -> np.ndarray:
    """Which texts are what their ids spell."""
    joined = b"".join(map(side.bytes.__getitem__, ids.tolist()))
    upto = np.concatenate([[0], np.cumsum(side.lengths[ids])])
    ends = upto[np.cumsum(counts)].tolist()
    return np.fromiter((joined[i:j] == text for i, j, text in zip([0, *ends], ends, given)),
                       bool, len(given))


def _paths(first: str | None, second: str | None) -> tuple[str, str]:
    folder = os.environ.get("TOKENIZER_DIR", "")
    return first or os.path.join(folder, FIRST_FILE), second or os.path.join(folder, SECOND_FILE)


def link_counts(docs: DataFrame, first: str | None = None, second: str | None = None,
                text: str = "text") -> DataFrame:
    """(first_id, second_id, n_links): how often two ids end together in the corpus.

    ``first`` and ``second`` are paths of vocabulary files present on every
    worker: byte-level ``tokenizers`` files, or SentencePiece models where they
    end in ``.model``. By default those in the folder that TOKENIZER_DIR names.
    Each task adds up its own pairs first. An empty table gives no rows.
    """
    paths = _paths(first, second)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = AlignedWords(*paths, writes=False)
        found, n, seen = np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(0, np.int64)

        def added_up() -> tuple[np.ndarray, np.ndarray]:
            pairs, where = np.unique(np.concatenate([found, words.pairs]), return_inverse=True)
            times = np.concatenate([n, np.repeat(seen, words.sizes[:, 2])])
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, where, times)
            return pairs, total

        for _, texts in portions(batches):
            numbers = [words.numbers(text) for text in texts]
            words.align()
            seen = np.concatenate([seen, np.zeros(len(words) - len(seen), np.int64)])
            spelled = [found for found in numbers if words.spelled[found].all()]
            if spelled:
                seen += np.bincount(np.concatenate(spelled), minlength=len(words))
            if words.full:
                found, n = added_up()
                words.reset()
                seen = np.zeros(0, np.int64)
        found, n = added_up()
        yield pa.RecordBatch.from_arrays(
            [pa.array(found >> 32), pa.array(found & 0xFFFFFFFF), pa.array(n)],
            ["first_id", "second_id", "n_links"])

    return (docs.select(F.lit(0), F.col(f"`{text}`"))
            .mapInArrow(count, "first_id long, second_id long, n_links long")
            .groupBy("first_id", "second_id").agg(F.sum("n_links").alias("n_links")))


def align_tokens(docs: DataFrame, first: str | None = None, second: str | None = None,
                 row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of tokens that two vocabularies make of every whole text.

    Returns (row_id, n_first, n_second, n_groups, groups, n_links, n_best,
    count_sum). ``groups`` lists the ids of both sides in order, as in
    ``5,6|7;8|9,10``. A link's count is how often its two ids are linked in all
    of ``docs``; ``n_best`` links have the highest count that their second id
    has with any, and ``count_sum`` adds up the counts.

    Both sides see the text with one space before it. Null and empty texts, and
    those that the ids of a side don't spell byte for byte, have zeros and an
    empty list. Repeated rows are all counted and returned; an empty table
    gives an empty result. Files as in :func:`link_counts`.
    """
    paths = _paths(first, second)
    # No more rows than the vocabularies have bytes.
    counted = link_counts(docs, *paths, text).toPandas()
    pairs = (counted["first_id"].to_numpy(np.int64) << 32) | counted["second_id"].to_numpy(np.int64)
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counted["n_links"].to_numpy(np.int64)[order]
    highest = np.zeros(int((pairs & 0xFFFFFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, pairs & 0xFFFFFFFF, counts)
    best = counts == highest[pairs & 0xFFFFFFFF]
    kind = docs.schema[row_id].dataType.simpleString()
    columns = "n_first long, n_second long, n_groups long, groups string, n_best long, count_sum long"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, key_type = AlignedWords(*paths), None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield batch

        def word_sums() -> np.ndarray:
            """Tokens, groups, best links and counts of each word."""
            place = np.searchsorted(pairs, words.pairs)
            upto = np.concatenate([[0], np.cumsum(words.sizes[:, 2])])
            sums = [np.diff(np.concatenate([[0], np.cumsum(of[place])])[upto]) for of in (best, counts)]
            return np.column_stack([words.sizes, *sums])

        for keys, texts in portions(typed()):
            numbers = [words.numbers(text) for text in texts]
            words.align()
            sums = word_sums()
            spelled = [words.spelled[found].all() for found in numbers]
            totals = np.array([sums[found].sum(0) if good else np.zeros(5, np.int64)
                               for found, good in zip(numbers, spelled)], np.int64)
            groups = ["".join(map(words.written.__getitem__, found.tolist()))[:-1] if good else ""
                      for found, good in zip(numbers, spelled)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), *[pa.array(totals[:, i]) for i in (0, 1, 2)],
                 pa.array(groups, pa.string()), pa.array(totals[:, 3]), pa.array(totals[:, 4])],
                ["row_id", *[c.split()[0] for c in columns.split(", ")]])
            if words.full:
                words.reset()

    return (docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`"))
            .mapInArrow(align, f"row_id {kind}, {columns}").withColumnRenamed("row_id", row_id)
            .withColumn("n_links", F.col("n_groups")))
