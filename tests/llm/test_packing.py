import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basket_engine.llm import packing, queries

SCHEMA = "doc_id long, text string"


@lru_cache
def library_tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


@pytest.fixture(scope="module")
def tokenizer():
    return library_tokenizer()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*" \n\t\r  \x1c'saétß1²漢😀.,!<|>", "<|endoftext|>"]),
                max_size=30).map("".join))
def test_ids_are_those_of_the_tokenizer_library(text):
    encoder = packing.text_encoder(packing.default_tokenizer())
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == library_tokenizer().encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "a" + "\n" * 2_000_000, "b \t" * 5 + "\r" * 1_500_000])
def test_very_long_white_space_is_encoded(text):
    encoder = packing.text_encoder(packing.default_tokenizer())
    ids = np.frombuffer(encoder.encode(text), "<u4").tolist()
    assert ids == library_tokenizer().encode(text, add_special_tokens=False).ids


def test_pieces_join_to_the_whole_text(spark, tokenizer):
    texts = [None, "", "a b c", "some words " * 40, "<|endoftext|>"]
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), SCHEMA),
                                capacity=16).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r["piece"], r["start"], r["length"], bytes(r["ids"])) for r in rows
                        if r["doc_id"] == i)
        ids = [x for p in pieces for x in np.frombuffer(p[3], "<u4").tolist()]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert [p[1] for p in pieces] == [sum(q[2] for q in pieces[:n]) for n in range(len(pieces))]
        assert all(p[2] == 16 for p in pieces[1:]) and 0 < pieces[0][2] <= 16


def placed(spark, lengths, capacity):
    df = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)],
                               "doc_id long, piece int, length long")
    by_sequence = {}
    for r in packing.place_pieces(df, capacity).collect():
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert sum(map(len, by_sequence.values())) == len(lengths)
    return len(by_sequence)


def test_sequences_are_gapless_and_few(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 60) for _ in range(3_000)] + [37] * 1_000
    assert placed(spark, lengths, 100) <= 1.01 * sum(lengths) / 100 + 1


def test_pieces_that_could_fill_every_sequence(spark):
    # 100 sequences would do; the approximate program may need a few more.
    lengths = [60, 40] * 50 + [30, 30, 20, 20] * 50
    assert placed(spark, lengths, 100) <= 105


def test_empty_and_repeated(spark):
    assert placed(spark, [], 100) == 0
    df = spark.createDataFrame([(1, 0, 5, "x")] * 3, "doc_id long, piece int, length long, extra string")
    rows = packing.place_pieces(df, 10).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 3 and rows[0]["extra"] == "x"


def test_cover_holds_the_histogram():
    cover = packing.fractional_cover({60: 5, 40: 5, 30: 2}, 100)
    for length, needed in {60: 5, 40: 5, 30: 2}.items():
        assert sum(dict(c).get(length, 0) * n for c, n in cover.items()) >= 0.9 * needed
    assert all(sum(x * n for x, n in c) <= 100 for c in cover)


def test_the_program_places_most_pieces_of_many_lengths():
    rng = random.Random(2)
    histogram = Counter(min(int(rng.expovariate(1 / 150)) + 1, 499) for _ in range(5_000))
    program, rest = packing.plan_sequences(histogram, 500)

    def held(plan):
        return sum((Counter({x: n * times for x, n in config}) for config, times in plan.items()),
                   Counter())

    assert held(program) + held(rest) == histogram
    assert held(rest).total() < 0.2 * histogram.total()
    assert all(sum(x * n for x, n in config) == 500 for config in program)
    volume = sum(x * n for x, n in histogram.items())
    assert program.total() + rest.total() <= volume / 500 + 2


def test_pieces_that_fill_no_sequence():
    assert packing.plan_sequences({37: 7}, 100) == ({((37, 2),): 3}, {((37, 1),): 1})


def test_query_returns_places_and_checksums(spark, tokenizer, tmp_path):
    texts = [None, "", "a few words", "many more words " * 1_500]
    spark.createDataFrame(list(enumerate(texts)), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.packed_documents(spark, str(tmp_path)).collect()
    expected = set()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        first = len(ids) % 2048 or 2048
        cuts = [0, *range(first, len(ids) + 1, 2048)]
        for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
            expected.add((i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
    assert {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    assert len(rows) == len(expected)
