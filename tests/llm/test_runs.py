import random

import numpy as np
import pytest

from basket_engine.llm import periodic_runs
from basket_engine.llm.queries import text_runs

SCHEMA = "doc_id long, text string"


def plain_runs(words, shortest):
    """Runs (start, end, period), by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(shortest, 2 * period):
                found.setdefault((start, i + period), period)
            i += i == start
    return sorted((*ends, period) for ends, period in found.items())


def repeating(rng, kinds, size):
    words = [rng.randint(1, kinds) for _ in range(size)]
    if size > 20 and rng.random() < 0.5:
        start = rng.randrange(size)
        period = 1 + rng.randrange((size - start) // 3 + 1)
        words[start:] = [words[start + i % period] for i in range(size - start)]
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_a_plain_search(shortest):
    rng = random.Random(shortest)
    for _ in range(400):
        words = repeating(rng, rng.choice([1, 2, 3, 5]), rng.choice([0, 1, 2, 12, 13, 14, 40, 150]))
        got = periodic_runs.find_periodic(np.array(words, np.int64), len(words) // 2, shortest)
        assert [tuple(r) for r in got.tolist()] == plain_runs(words, shortest)


def test_texts_lose_their_repeats(spark):
    rng = random.Random(1)
    texts = {i: "\t".join(f"é{w}" for w in repeating(rng, 3, rng.randint(0, 120))) for i in range(60)}
    texts |= {100: None, 101: " \n", 102: "a " * 30_000, 103: texts[5], 104: "x\x1cy " * 12}
    rows = [*texts.items(), (103, texts[5]), (None, "b " * 12)]
    df = spark.createDataFrame([(i, t, "own") for i, t in rows], SCHEMA + ", runs string")
    got = periodic_runs.cut_repeats(df).collect()
    assert len(got) == len(rows)
    for row in got:
        words = ("b " * 12 if row["doc_id"] is None else texts[row["doc_id"]] or "").encode().split()
        runs = [(0, len(words), 1)] if row["doc_id"] == 102 else plain_runs(words, 12)
        dropped = {i for start, end, period in runs for i in range(start + period, end)}
        assert row["n_words"] == len(words)
        assert [tuple(r) for r in row["runs"]] == sorted(
            ((s, e - s, p) for s, e, p in runs), key=lambda r: (r[0], r[2]))
        assert row["text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    assert periodic_runs.cut_repeats(df.limit(0)).count() == 0


def test_summary_names_the_longest_run(spark):
    text = "a b " * 6 + "c " + "d e f " * 4 + "g"
    df = spark.createDataFrame([(1, text), (2, "no run here"), (3, None)], SCHEMA)
    got = {r["doc_id"]: r for r in text_runs(df).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 12, 2, 6000)
    assert tuple(got[2])[1:6] == tuple(got[3])[1:6] == (0, None, None, None, None)
