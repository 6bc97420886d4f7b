import hashlib
import random
import re

import numpy as np
import pytest

from basket_engine.llm import exact_copies, simhash
from basket_engine.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def test_trie_keeps_every_string_apart():
    rng = random.Random(1)
    keys = {bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(300)}
    trie = exact_copies.RadixTrie()
    for key in keys:
        trie.terminal(key)[2] = key
    assert all(trie.terminal(key)[2] == key for key in keys)


@pytest.mark.parametrize("limit", [exact_copies.TRIE_BYTES, 0])
def test_copies_equal_a_plain_grouping(spark, monkeypatch, limit):
    monkeypatch.setattr(exact_copies, "TRIE_BYTES", limit)
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab \t\n", k=rng.randint(0, 6))) for _ in range(400)]
    texts += [None, "é ", "é", "a b" * 40_000]
    groups = {}
    for i, text in enumerate(texts):
        key = re.sub("[ \t-\r]", "", text or "")
        groups.setdefault(key, []).append((-len(text or ""), i))
    got = exact_copies.exact_copies(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        key = re.sub("[ \t-\r]", "", texts[r["doc_id"]] or "")
        keep = min(groups[key])[1]
        assert (r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) == (
            keep, len(groups[key]), keep == r["doc_id"], hashlib.sha256(key.encode()).hexdigest())


def test_exact_copies_of_odd_rows(spark):
    df = spark.createDataFrame([(None, "a", 1), (3, "a", 1), (3, "a", 1)],
                               SCHEMA + ", keep_id long")
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"])
                 for r in exact_copies.exact_copies(df).collect())
    assert got == [(0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
    assert exact_copies.exact_copies(df.limit(0)).count() == 0


def test_prints_up_to_three_bits_apart_share_a_key():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 1 << 64, 3_000, dtype=np.uint64)
    for bits in (0, 1, 2, 3):
        moved = prints.copy()
        for i in range(len(moved)):
            for bit in rng.choice(64, bits, replace=False):
                moved[i] ^= np.uint64(1) << np.uint64(bit)
        ours = set(zip(*(x.tolist() for x in simhash.fingerprint_keys(prints))))
        theirs = zip(*(x.tolist() for x in simhash.fingerprint_keys(moved)))
        assert len({owner for owner, key in theirs if (owner, key) in ours}) == len(prints)


def components(nodes, linked):
    """Smallest reachable node of every node, by walking all links."""
    lowest = {}
    for start in sorted(nodes):
        if start in lowest:
            continue
        front = [start]
        while front:
            here = front.pop()
            if here not in lowest:
                lowest[here] = start
                front.extend(n for n in nodes if n not in lowest and linked(here, n))
    return lowest


@pytest.mark.parametrize("small", [simhash.SMALL_GROUP, 1])
def test_fingerprint_links_connect_what_all_pairs_connect(spark, monkeypatch, small):
    monkeypatch.setattr(simhash, "SMALL_GROUP", small)
    rng = random.Random(4)
    prints = {0}
    for _ in range(40):
        here = rng.getrandbits(64)
        for _ in range(8):
            prints.add(here)
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                here ^= 1 << bit
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    df = spark.createDataFrame([(signed(x),) for x in prints], "print long")
    got = {r["node"]: r["root"] for r in connected_components(simhash.fingerprint_links(df)).collect()}
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3
    expected = components({signed(x) for x in prints}, near)
    assert {x: got.get(x, x) for x in expected} == expected


def test_near_copies_of_odd_rows(spark):
    rows = [(5, None), (4, " \n"), (9, "one two three four"), (2, "ONE  two three four"),
            (2, "ONE  two three four"), (7, "word " * 100_000)]
    got = sorted(tuple(r) for r in simhash.near_copies(spark.createDataFrame(rows, SCHEMA)).collect())
    assert [(r[0], r[2]) for r in got] == [(2, 2), (2, 2), (4, 4), (5, 4), (7, 7), (9, 2)]
    assert got[2][1] == "0" * 16
    assert simhash.near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(5).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(1, 1), (3, None)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(200)}
