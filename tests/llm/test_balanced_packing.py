import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from basket_engine.llm import balanced_packing as bp
from basket_engine.llm.queries import packed_by_cost

SCHEMA = "doc_id long, text string"


def test_encoder_gives_the_librarys_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], bp.TOKENIZER_FILE)
    library, encode = Tokenizer.from_file(path), bp.word_encoder(path).encode
    rng = random.Random(2)
    texts = ["".join(rng.choices(" \n\tab'sSé1,.　\r\x1c😀EÉİΣσ́̇K<|€½", k=30)) for _ in range(3_000)]
    texts += ["a <|endoftext|> b", "x<|ENDOFTEXT|>", "don't we'll 'S a's. b''s x'.", " " * 2_000_000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode(text), np.uint32).tolist() == ids


def test_plan_takes_the_cheapest_sequence_with_room():
    """The plan over counts gives the costs that placing piece by piece gives."""
    rng = random.Random(3)
    lengths = [min(64, 1 + int(rng.expovariate(0.05))) for _ in range(400)]
    runs = bp.plan_sequences(Counter(lengths), 64, 100)
    costs, tokens = Counter(), Counter()
    for _, _, _, pieces, _, part, sequence, offset in runs.tolist():
        for i in range(sequence, sequence + pieces):
            assert tokens[i] == offset
            tokens[i] += part
            costs[i] += bp.sequence_cost(part, 100)
    total = sum(lengths)
    sizes = [64] * (total // 64) + [1 << b for b in range(6) if total % 64 >> b & 1]
    assert sorted(tokens.values()) == sorted(sizes)

    room = sorted(sizes, reverse=True)
    cost, waiting = [0] * len(room), sorted(lengths)
    while waiting:
        piece = waiting.pop()
        fitting = [i for i, r in enumerate(room) if r >= piece]
        i = min(fitting, key=cost.__getitem__) if fitting else room.index(max(room))
        part = min(piece, room[i])
        room[i] -= part
        cost[i] += bp.sequence_cost(part, 100)
        if part < piece:
            waiting = sorted([*waiting, piece - part])
    full = sorted(costs.values())
    assert abs(np.std(full) - np.std(cost)) < 0.1 * np.std(cost) + 1 and sum(room) == 0


def test_packed_tokens_make_up_the_documents(spark, tmp_path):
    rng = random.Random(5)
    texts = {i: " ".join(rng.choices(["the", "basket", "Äpfel,", "12", "zqx"], k=rng.choice([1, 9, 300, 3_000])))
             for i in range(150)}
    texts |= {900: None, 901: "", 902: "a " * 20_000}
    folder = str(tmp_path)
    rows = [*texts.items(), (None, "no id"), (7, texts[7])]
    spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA + ", length int").write.parquet(
        f"{folder}/documents.parquet")
    got = packed_by_cost(spark, folder).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bp.TOKENIZER_FILE))
    places, pieces, total = defaultdict(list), defaultdict(list), 0
    for r in got:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
    for key, text in [*texts.items(), (None, "no id")]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        copies = 2 if key == 7 else 1
        total += copies * len(ids)
        assert sum(r["length"] for r in pieces[key]) == copies * len(ids)
        if copies == 1:
            upto = 0
            for r in sorted(pieces[key], key=lambda r: r["start"]):
                assert r["start"] == upto and r["doc_tokens"] == len(ids)
                upto += r["length"]
                assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:upto].tobytes())
    lengths = []
    for parts in places.values():
        upto = 0
        for offset, length in sorted(parts):
            assert offset == upto
            upto += length
        lengths.append(upto)
    assert sum(lengths) == total
    assert Counter(lengths)[4096] == total // 4096 and all(n & n - 1 == 0 for n in lengths)


def test_an_empty_table_packs_to_nothing(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    tokens = bp.store_tokens(docs, str(tmp_path / "tokens"))
    assert bp.place_by_cost(tokens).count() == 0
