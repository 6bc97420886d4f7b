import random

from basket_engine.llm import shards


def minimax(sizes, n_shards):
    """Smallest possible largest sum of ``n_shards`` contiguous runs, by trying each capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, held = 1, 0
        for size in sizes:
            if held + size > capacity:
                used, held = used + 1, 0
            held += size
        if used <= n_shards:
            return capacity


def assigned(spark, texts, n_shards):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return shards.assign_shards(df, n_shards).collect()


def check(rows, texts, n_shards):
    by_text, slots, sizes = {}, {}, {}
    for r in rows:
        text = texts[r["doc_id"]] or ""
        assert r["size"] == len(text.encode()) + 8 and 0 <= r["shard"] < n_shards
        assert by_text.setdefault(text, r["shard"]) == r["shard"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return max(sizes.values())


def test_largest_shard_is_as_small_as_possible(spark):
    import hashlib
    rng = random.Random(5)
    texts = ["x" * rng.randint(0, 60) + str(rng.randint(0, 80)) for _ in range(300)]
    texts += ["a large group"] * 60 + [None, ""]
    groups = {}
    for text in texts:
        key = hashlib.sha256((text or "").encode()).hexdigest()
        groups[key] = groups.get(key, 0) + len((text or "").encode()) + 8
    sizes = [groups[k] for k in sorted(groups)]
    for n_shards in (1, 3, 7):
        largest = check(assigned(spark, texts, n_shards), texts, n_shards)
        assert largest == minimax(sizes, n_shards)


def test_refined_ranges_give_the_same_cuts(spark, monkeypatch):
    rng = random.Random(6)
    texts = [str(rng.random()) * rng.randint(1, 5) for _ in range(400)]
    fine = assigned(spark, texts, 5)
    monkeypatch.setattr(shards, "FIRST_DIGITS", 1)
    monkeypatch.setattr(shards, "MORE_DIGITS", 1)
    coarse = assigned(spark, texts, 5)
    assert check(fine, texts, 5) == check(coarse, texts, 5)


def test_empty_and_fewer_groups_than_shards(spark):
    assert assigned(spark, [], 4) == []
    rows = assigned(spark, ["same"] * 5, 4)
    assert len({r["shard"] for r in rows}) == 1


def test_repeated_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "a", "old")] * 3 + [(None, "b", "old")],
                               "doc_id long, text string, shard string")
    rows = shards.assign_shards(df, 2).collect()
    assert len(rows) == 4 and {(r["shard"], r["slot"]) for r in rows} and len(
        {(r["shard"], r["slot"]) for r in rows}) == 4
