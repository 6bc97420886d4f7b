import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basket_engine.llm import token_alignment

SCHEMA = "doc_id long, text string"


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, token_alignment.FIRST_FILE))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.SECOND_FILE))
    sides = [token_alignment.vocabulary(os.path.join(folder, f)).bytes
             for f in (token_alignment.FIRST_FILE, token_alignment.SECOND_FILE)]
    return first, second, sides


def plain_groups(libraries, text):
    """Groups of ids of both libraries over a whole text, by walking along its bytes."""
    first, second, sides = libraries
    if not text:
        return []
    ids = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    if any(b"".join(side[i] for i in found) != (" " + text).encode() for side, found in zip(sides, ids)):
        return []
    groups, places, ends = [], [0, 0], [0, 0]
    while places[0] < len(ids[0]):
        group = [], []
        while not group[0] or not group[1] or ends[0] != ends[1]:
            side = 0 if ends[0] <= ends[1] and (ends[0] < ends[1] or not group[0]) else 1
            token = ids[side][places[side]]
            group[side].append(token)
            ends[side] += len(sides[side][token])
            places[side] += 1
        groups.append(group)
    return groups


def test_alignment_equals_a_plain_walk(spark, libraries):
    rng = random.Random(4)
    texts = {i: "".join(rng.choices(["token", "isation", " ", "  ", "\n", "'s", "é", "日本", "1", "😀",
                                     ". ", "\r", "\x1c"], k=rng.randint(0, 40))) for i in range(300)}
    texts |= {500: None, 501: "", 502: "x▁y", 503: "a <|endoftext|> <s> b", 504: " " * 300_000 + "x",
              505: "word " * 300_000, 506: texts[3]}
    df = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], SCHEMA + ", groups int")
    got = {r["doc_id"]: r for r in token_alignment.align_tokens(df).collect()}
    groups = {i: plain_groups(libraries, t) for i, t in texts.items()}
    links = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
    highest = Counter()
    for (_, b), n in links.items():
        highest[b] = max(highest[b], n)
    assert got.keys() == texts.keys()
    for i, found in groups.items():
        counts = [links[a[-1], b[-1]] for a, b in found]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in found)
        assert (got[i]["n_first"], got[i]["n_second"], got[i]["n_groups"], got[i]["n_links"]) == (
            sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found))
        assert got[i]["groups"] == written
        assert got[i]["count_sum"] == sum(counts)
        assert got[i]["n_best"] == sum(n == highest[b[-1]] for n, (_, b) in zip(counts, found))
    assert not got[502]["n_groups"] and not got[500]["n_groups"]


def test_words_are_forgotten_without_changing_counts(spark, monkeypatch):
    texts = ["one two three", "two three four", "two", "five one"] * 3
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA).coalesce(1)
    expected = sorted(map(tuple, token_alignment.align_tokens(df).collect()))
    for name, size in (("WORDS", 1), ("WORD_CHARACTERS", 1)):
        monkeypatch.setattr(token_alignment, name, size)
    assert sorted(map(tuple, token_alignment.align_tokens(df).collect())) == expected
    assert token_alignment.align_tokens(df.limit(0)).count() == 0
