import random

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from basket_engine.llm import language, text_batches

WORDS = {
    "en": "the of and to in that is was he for it with as his on be at by had not".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein".split(),
    "fr": "le de un être et à il avoir ne je son que se qui ce dans en du elle".split(),
}


def sentences(spark, n, seed):
    rng = random.Random(seed)
    rows = [(i, lang, " ".join(rng.choices(words, k=12)))
            for i, (lang, words) in enumerate(list(WORDS.items()) * n)]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_held_out_accuracy(spark):
    profiles = language.train_profiles(sentences(spark, 60, 1))
    told = language.identify_languages(sentences(spark, 40, 2), profiles)
    right = told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97
    assert told.filter("score < 0 or score > 1").count() == 0


def test_training_sample_keeps_every_language(spark):
    profiles = language.train_profiles(sentences(spark, 100, 3), rows_per_language=40)
    assert sorted(profiles) == ["de", "en", "fr"]


def test_odd_texts_and_clashing_columns(spark):
    profiles = language.train_profiles(sentences(spark, 30, 4))
    rows = [(1, None, 7.0), (2, "", 7.0), (3, "12 !? 3", 7.0), (4, "the", 7.0), (4, "the", 7.0),
            (5, "the of and " * 200_000, 7.0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score double")
    got = [(r["doc_id"], r["lang_pred"]) for r in language.identify_languages(df, profiles).collect()]
    assert sorted(got) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "en"), (5, "en")]
    assert language.identify_languages(df.limit(0), profiles).count() == 0


def test_no_labels_means_unknown(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    profiles = language.train_profiles(df)
    assert profiles == {}
    assert language.identify_languages(df, profiles).first()["lang_pred"] == "und"


def test_long_texts_are_counted_in_parts_without_loss(monkeypatch):
    text = "ab cde f " * 50
    whole = language.ngrams(text)
    monkeypatch.setattr(language, "CHUNK", 7)
    parts = language.ngrams(text)
    assert whole[0].tolist() == parts[0].tolist() and whole[1].tolist() == parts[1].tolist()


def test_texts_of_a_large_batch_are_counted_in_bounded_portions(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "de"] * 2_000, "text": ["word " * 200] * 4_000})
    sizes, ngrams = [], language.ngrams
    monkeypatch.setattr(language, "ngrams", lambda text: sizes.append(len(text)) or ngrams(text))
    counted = pa.Table.from_batches(language._count_by_language(iter([batch])))
    assert max(sizes) <= text_batches.CHARACTERS
    w = counted.filter(pc.equal(counted["code"], ord("w")))
    assert sum(w["n"].to_pylist()) == 200 * 4_000
