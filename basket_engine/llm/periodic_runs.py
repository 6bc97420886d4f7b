"""Find stretches of a text that repeat themselves, and cut the repeats out.

A run with period p is a stretch of at least 2 p words in which words p apart
are the same. Wherever it starts, it covers two neighbouring points of the grid
0, p, 2 p, ...: so for every period, neighbouring grid points are compared, n / p
of them in a text of n words. From two equal points it is enough to know how far
the text agrees with itself to the right and to the left.

That question is answered without a full suffix array. Only suffixes at places
whose remainder by 13 lies in a difference cover are sorted. Any two places
reach sorted ones together within 12 words, which are compared one by one; from
there a sparse table over the sorted suffixes gives the rest.

All texts of a portion are searched together, with a mark between them that no
run can cross.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basket_engine.llm.text_batches import portions

STEP, COVER = 13, (0, 1, 3, 9)     # every difference by 13 is one of two members of the cover
SHORTEST = 12
PAIRS = 1 << 20                    # pairs of grid points compared at a time
KEY_BITS = 62


def _shifts() -> np.ndarray:
    """Words to go until places with two given remainders are both in the cover."""
    return np.array([[next(k for k in range(STEP) if (i + k) % STEP in COVER and (j + k) % STEP in COVER)
                      for j in range(STEP)] for i in range(STEP)])


SHIFTS = _shifts()


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class CommonPrefixes:
    """How many words agree from any two different places of a text on.

    ``words`` are numbers from 1 on.
    """

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * STEP, words.dtype)])
        # Sampled places class by class, so the next one STEP words on is the next in the array.
        # Each class goes on until its block of STEP words reaches past the end, so those differ.
        places = np.concatenate([np.arange(c, n + 1, STEP) for c in COVER])
        self.sampled = np.zeros(n + STEP, np.int64)
        self.sampled[places] = np.arange(len(places))
        # Blocks of STEP words, then of twice as many and so on, until all differ.
        bits = int(self.words.max(initial=1)).bit_length()
        ranks, k = self.words[places].astype(np.int64), 1
        while k < STEP:
            known = int(ranks.max(initial=1)).bit_length()
            more = min(max(1, (KEY_BITS - known) // bits), STEP - k)
            for _ in range(more):
                ranks = ranks << bits | self.words[places + k]
                k += 1
            ranks = _ranks(ranks)
        levels = [ranks]
        while ranks.max(initial=0) + 1 < len(ranks):
            width = 1 << len(levels) - 1
            following = np.concatenate([ranks[width:], np.zeros(min(width, len(ranks)), np.int64)])
            ranks = _ranks(ranks << 32 | following)
            levels.append(ranks)
        self.rank = ranks
        order = np.argsort(ranks)
        one, two, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(len(order) - 1, 0), np.int64)
        for level in reversed(range(len(levels))):
            same = levels[level][one] == levels[level][two]
            common += same << level
            one, two = one + (same << level), two + (same << level)
        self.lowest = [common]             # of 1, 2, 4, ... neighbours in the order
        while 2 << len(self.lowest) - 1 <= len(common):
            last, width = self.lowest[-1], 1 << len(self.lowest) - 1
            self.lowest.append(np.minimum(last[:-width], last[width:]))

    def _walk(self, i: np.ndarray, j: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
        """Words that agree, at most ``steps``."""
        common = np.zeros(len(i), np.int64)
        going = np.arange(len(i))
        limits = np.broadcast_to(steps, len(i))
        for k in range(STEP):
            going = going[limits[going] > k]
            going = going[self.words[i[going] + k] == self.words[j[going] + k]]
            if not len(going):
                break
            common[going] += 1
        return common

    def lengths(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Words that agree from the places ``i`` and ``j`` on, pair by pair."""
        shift = SHIFTS[i % STEP, j % STEP]
        common = self._walk(i, j, shift)
        on = np.flatnonzero(common == shift)
        if len(on):
            a, b = (self.rank[self.sampled[x[on] + shift[on]]] for x in (i, j))
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.empty(len(on), np.int64)
            for at in np.unique(level):
                of = level == at
                lowest = self.lowest[at]
                blocks[of] = np.minimum(lowest[low[of]], lowest[high[of] - (1 << at)])
            reached = shift[on] + STEP * blocks
            common[on] = reached + self._walk(i[on] + reached, j[on] + reached, STEP)
        return common


def _grid_pairs(words: np.ndarray, longest: int, shortest: int) -> Iterator[tuple]:
    """(place, period) of neighbouring grid points with the same word, for periods up to ``longest``."""
    n = len(words)
    turn = min(longest, int(n ** 0.5) + 1)
    for period in range(1, turn + 1):
        step = max(period, shortest - period)   # short periods still need runs of ``shortest``
        place = np.flatnonzero(words[:n - period:step] == words[period::step][:-(-(n - period) // step)])
        yield place * step, np.full(len(place), period)
    # For longer periods, all first grid points at once, then all second ones and so on.
    for point in range(-(-n // (turn + 1)) if longest > turn else 0):
        periods = np.arange(turn + 1, min(longest, (n - 1) // (point + 1)) + 1)
        periods = periods[words[periods * point] == words[periods * (point + 1)]]
        yield periods * point, periods


def find_periodic(words: np.ndarray, longest: int, shortest: int = SHORTEST) -> np.ndarray:
    """Runs (start, end, period) of a sequence of numbers from 1 on, by start and end.

    Only maximal runs of at least ``shortest`` words with their smallest period,
    which is at most ``longest``.
    """
    found = np.empty((0, 3), np.int64)
    n = len(words)
    if n < max(shortest, 2):
        return found
    right, left = CommonPrefixes(words), CommonPrefixes(words[::-1])

    def grown(places: np.ndarray, periods: np.ndarray) -> np.ndarray:
        ends = places + periods + right.lengths(places, places + periods)
        inner = np.flatnonzero(places > 0)
        starts = places.copy()
        starts[inner] -= left.lengths(n - places[inner], n - places[inner] - periods[inner])
        runs = np.stack([starts, ends, periods], 1)
        runs = np.concatenate([found, runs[ends - starts >= np.maximum(shortest, 2 * periods)]])
        runs = runs[np.lexsort(runs.T[::-1])]   # of equal stretches, the smallest period first
        return runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1), axis=1)]

    waiting, size = [], 0
    for places, periods in _grid_pairs(words, longest, shortest):
        waiting.append((places, periods))
        size += len(places)
        if size >= PAIRS:
            found = grown(*map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
    return grown(*map(np.concatenate, zip(*waiting))) if size else found


def cut_repeats(docs: DataFrame, shortest: int = SHORTEST, row_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """Every whole text's periodic runs, and the text without their repeats.

    Returns (row_id, n_words, runs, text). Words are parted by ASCII white
    space and numbered from 0. ``runs`` are structs (start, length, period) in
    order of start and period: stretches of at least ``shortest`` words and two
    periods that no neighbouring word extends. Of each run the words of its
    first period stay, unless another run drops them; the words that stay are
    joined by single spaces. Null and empty texts have no words and become
    empty. Every row is judged on its own, so repeated rows and ids do no harm;
    an empty table gives an empty result.
    """
    kind = docs.schema[row_id].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_type = None

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field(0).type
                yield batch

        for keys, texts in portions(typed()):
            lists = [(value or "").encode().split() for value in texts]
            number: dict[bytes, int] = {}
            parts = []
            for i, words in enumerate(lists):
                parts += [np.fromiter((number.setdefault(w, len(number) + 1) for w in words),
                                      np.int64, len(words)), np.array([-i - 1])]
            joined = np.concatenate(parts)
            between = joined < 0
            joined[between] = len(number) - joined[between]      # a number of its own for each mark
            sizes = np.array([len(words) for words in lists])
            begins = np.concatenate([[0], np.cumsum(sizes + 1)])
            runs = find_periodic(joined, int(sizes.max()) // 2, shortest)
            runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
            change = np.zeros(len(joined) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            stays = np.cumsum(change) == 0
            owner = np.searchsorted(begins, runs[:, 0], side="right") - 1
            columns = [runs[:, 0] - begins[owner], runs[:, 1] - runs[:, 0], runs[:, 2]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(
                     pa.array(np.searchsorted(owner, np.arange(len(lists) + 1)), pa.int32()),
                     pa.StructArray.from_arrays([*map(pa.array, columns)], fields=list(run_type))),
                 pa.array([b" ".join(compress(words, stays[b:b + len(words)].tolist()))
                           for words, b in zip(lists, begins.tolist())], pa.binary()).cast(pa.string())],
                ["row_id", "n_words", "runs", "text"])

    return (docs.select(F.col(f"`{row_id}`"), F.col(f"`{text}`"))
            .mapInArrow(cut, f"row_id {kind}, n_words long, "
                             "runs array<struct<start:long,length:long,period:long>>, text string")
            .withColumnRenamed("row_id", row_id))
