import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from basket_engine.llm import packing

WORDS = "river stone cloud maple ember harbor lantern meadow copper violet thunder willow".split()


def text(seed, n=80):
    return " ".join(f"{WORDS[(seed * 7 + i * i) % 12]}{(seed + i) % 17}x" for i in range(n))


@pytest.fixture
def folder(spark, tmp_path):
    docs = [(i, text(i), "en", "made up", 1) for i in range(20)]
    item = " ".join(f"question{i}" for i in range(30))
    docs += [(20, text(3).replace(" ", "  ", 1), "en", "made up", 1), (21, "12 34", "en", "s", 1),
             (22, text(40) + " " + item, "en", "made up", 1), (23, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_drop_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        gone.append(before - {r["doc_id"] for r in docs.select("doc_id").collect()})
    assert gone == [{21, 23}, {3}, set(), {22}]


def test_run_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {
        i for i in range(21) if i != 3}
    # The packed ids are those of the texts.
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = {r["doc_id"]: r["text"]
             for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    ids = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert ids == {i: tokenizer.encode(texts[i], add_special_tokens=False).ids + [0] for i in ids}


def test_documents_stay_when_none_has_a_language(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, docs, folder)
    assert {r["doc_id"] for r in kept.collect()} == {*range(21), 22}


def test_repeated_rows_and_rows_without_an_id(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    long = [text(i, 400) for i in range(6)]
    rows = [(1, long[0]), (1, long[0]), (1, long[0].replace(" ", "  ", 1)), (1, long[1]),
            (2, long[1]), (None, long[2]), (None, long[2]), (None, long[3]), (3, long[3]),
            (None, long[4] + " end"), (None, long[4] + " END"), (None, long[5] + " " + item)]
    docs = spark.createDataFrame([(i, t, "en", "made up", 1) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for stage in (corpus_pipeline.without_exact_copies, corpus_pipeline.without_near_copies,
                  corpus_pipeline.without_benchmark):
        docs = stage(spark, docs, folder).checkpoint()
        kept.append(sorted(((r["doc_id"] or 0, r["text"]) for r in docs.collect())))
    unique = [(1, rows[2][1]), (1, long[1]), (0, long[2]), (3, long[3])]
    assert kept[0] == sorted(unique + [(0, t) for _, t in rows[9:]])
    assert len(kept[1]) == len(kept[0]) - 1
    assert [k for k in kept[2] if not k[1].lower().endswith(" end")] == sorted(unique)
    assert len(kept[2]) == len(unique) + 1
