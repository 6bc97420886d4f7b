import random

import pytest

from basket_engine.llm import decontamination, repeated_passages

SCHEMA = "doc_id long, text string"


def plain_cut(texts, window):
    """Words that stay in each text, by comparing every window with all earlier ones."""
    first, kept = {}, {}
    for key in sorted(texts):
        words = (texts[key] or "").split()
        covered = set()
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if first.setdefault(run, key) < key:
                covered.update(range(i, i + window))
        kept[key] = (len(words), len(covered),
                     " ".join(w for i, w in enumerate(words) if i not in covered))
    return kept


@pytest.mark.parametrize("window, limit", [(3, repeated_passages.BUCKET_BYTES), (8, 1)])
def test_cut_equals_a_plain_comparison(spark, window, limit):
    rng = random.Random(window)
    shared = [" ".join(rng.choices("abcdefg", k=12)) for _ in range(6)]
    texts = {i: "\t".join(rng.choice([rng.choice(shared), " ".join(rng.choices("abcdé", k=5))])
                          for _ in range(rng.randint(0, 8))) for i in range(120)}
    texts |= {500: None, 501: "", 502: "a " * 2_000, 503: "a " * 1_000}
    got = repeated_passages.drop_repeated_passages(
        spark.createDataFrame(list(texts.items()), SCHEMA), window=window,
        bucket_bytes=limit).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == plain_cut(
        texts, window)


def test_cut_of_empty_table_and_null_ids(spark):
    words = " ".join(str(i) for i in range(60))
    df = spark.createDataFrame([(None, words), (2, words), (1, words)], SCHEMA)
    got = {r["doc_id"]: r["n_removed"] for r in repeated_passages.drop_repeated_passages(df).collect()}
    assert got == {None: 0, 1: 0, 2: 60}
    assert repeated_passages.drop_repeated_passages(df.limit(0)).count() == 0


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_contained_items_equal_a_plain_search(spark):
    rng = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    items = {i: rng.choices(words, k=rng.randint(3, 60)) for i in range(40)}
    docs = {}
    for i in range(80):
        item = list(items[rng.randrange(40)])
        for _ in range(rng.randint(0, 4)):  # a few words changed: near the limit on either side
            item[rng.randrange(len(item))] = "other"
        docs[i] = " ".join(rng.choices(words, k=rng.randint(0, 300)) + item).title() + "."
    docs |= {900: None, 901: ""}
    items = {k: ", ".join(v) for k, v in items.items()} | {900: None, 901: "too short"}
    expected = {}
    for d, text in docs.items():
        for i, item in items.items():
            if shingles(item):
                share = len(shingles(item) & shingles(text)) / len(shingles(item))
                if share >= 0.8:
                    expected[d, i] = round(share, 9)
    got = decontamination.contained_items(
        spark.createDataFrame(list(docs.items()) * 2, SCHEMA),
        spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert expected and {(r["doc_id"], r["item_id"]): round(r["containment"], 9)
                         for r in got} == expected and len(got) == len(expected)


def test_contained_items_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], SCHEMA)
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.contained_items(docs, items).count() == 1
    assert decontamination.contained_items(docs.limit(0), items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_only_windows_that_another_document_may_have_are_compared():
    assert repeated_passages._unshared([(b"a b c", 4, 4)])
    assert not repeated_passages._unshared([(b"a b c", 4, 7)])
    assert not repeated_passages._unshared([(b"a b c", 4, 4), (b"a b d", 4, 4)])
