import datetime
import random
import re
import time

from basket_engine.llm import licenses, url_lists


def day(n):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(days=n)


CAPTURES = "page_id long, url string, fetched_at timestamp"
ENTRIES = "host string, blocked boolean, dated_at timestamp"


def test_verdicts_equal_a_plain_lookup(spark):
    rng = random.Random(3)
    hosts = ["a.example", "b.a.example", "c.b.a.example", "d.example", "example"]
    entries = [(rng.choice(hosts), rng.choice([True, False, None]), day(rng.randrange(600)))
               for _ in range(60)]
    entries += [(None, True, day(1)), ("a.example", True, None)]
    captures = [(i, f"https://{rng.choice(hosts)}/x", day(rng.randrange(-20, 700))) for i in range(300)]
    captures += [(900, None, day(5)), (901, "no url", day(5)), (902, "http://a.example/", None)]
    got = url_lists.judge_captures(spark.createDataFrame(captures * 2, CAPTURES),
                                   spark.createDataFrame(entries, ENTRIES)).collect()
    assert len(got) == 2 * len(captures)
    for r in got:
        expected = (None, None, False)
        host = re.sub("^https?://|/.*", "", r["url"] or "") if r["host"] else ""
        while host and r["fetched_at"]:
            valid = [(at, blocked is not None, blocked or False) for h, blocked, at in entries
                     if h == host and at and at <= r["fetched_at"]]
            if valid and max(valid)[1]:
                expected = (host, max(valid)[0], max(valid)[2])
                break
            host = host.partition(".")[2]
        assert (r["listed_host"], r["listed_at"], r["blocked"]) == expected


def test_lists_without_rows(spark):
    captures = spark.createDataFrame([(1, "http://User@A.example.:80/p", day(1))], CAPTURES)
    entries = spark.createDataFrame([("a.example", True, day(0))], ENTRIES)
    assert url_lists.judge_captures(captures, entries).first()["blocked"]
    assert not url_lists.judge_captures(captures, entries.limit(0)).first()["blocked"]
    assert url_lists.judge_captures(captures.limit(0), entries).count() == 0


def found(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["doc_id"]: r for r in licenses.find_licenses(df, licenses.word_rarity(df)).collect()}


def test_phrases_and_notices(spark):
    texts = ["Copyright. All rights reserved. ALL-RIGHTS reserved", "Released under the MIT License.",
             "License MIT the under released", "Licensed under CC BY-NC 4.0.", None, "", "é cc by",
             "Permission is hereby granted, free of charge, to any person obtaining a copy",
             "the cat sat under the license plate"] + ["the of and is to any"] * 40
    got = found(spark, texts)
    base = lambda i: tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word"))
    assert base(0) == (7, 2, 1, 4) and got[0]["labels"] == ["reserved"]
    assert got[1]["labels"] == ["mit"] and got[1]["base_labels"] == [] and got[1]["score"] > 0.5
    assert got[2]["labels"] == [] and got[8]["labels"] == []
    assert got[3]["labels"] == ["cc-by", "cc-by-nc"] and base(3) == (7, 1, 2, 2)
    assert base(4) == base(5) == (0, 0, None, None) and got[4]["score"] == 0
    assert base(6) == (3, 1, 1, 1) and got[7]["labels"] == ["mit"]


def test_licenses_keep_rows_and_replace_clashing_columns(spark):
    df = spark.createDataFrame([(1, "cc by", "old")] * 2, "doc_id long, text string, labels string")
    rows = licenses.find_licenses(df, licenses.word_rarity(df)).collect()
    assert [r["labels"] for r in rows] == [["cc-by"]] * 2
    assert licenses.find_licenses(df.limit(0), {}).count() == 0


def test_a_short_notice_is_found_whatever_the_other_documents_hold(spark):
    common = "this universal public domain dedication is released under version 1 0 and 2 0"
    rare = ["dedication universal domain"]
    for others in ([], [common] * 40, rare + ["license 1 0 2 under released public"] * 40):
        got = found(spark, ["License: CC0 1.0", "The MIT License"] + others)
        assert got[0]["labels"] == ["cc0"] and got[1]["labels"] == ["mit"]
        assert 0 < got[0]["score"] < 1 and all(not got[i]["labels"] for i in got if i > 1)


def test_texts_with_very_many_notices(spark):
    """A collection of third-party notices, made up for the test, takes seconds."""
    texts = ["Released under the MIT License. " * 50_000, "Licensed under CC BY-NC 4.0. " * 5_000]
    started = time.monotonic()
    got = found(spark, texts)
    assert time.monotonic() - started < 60
    assert got[0]["labels"] == ["mit"] and got[0]["score"] == 1 and got[0]["n_words"] == 250_000
    assert got[1]["labels"] == ["cc-by", "cc-by-nc"] and got[1]["n_base"] == 5_000
