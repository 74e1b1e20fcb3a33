"""Winnowing against plain Python, and its promise for shared passages."""

import random

from pyspark.sql import functions as F

from paylake.llm.winnow import edited_fingerprints, picks, positions, with_next


def picked(spark, texts, k, window):
    df = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    rows = df.select("i", positions(picks(F.col("text"), k, window)).alias("p")).collect()
    return [[tuple(x) for x in r["p"]] for r in sorted(rows)]


def test_each_window_gives_its_rightmost_minimum(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=n)) for n in (1, 2, 3, 4, 5, 9, 40, 300)]
    every = picked(spark, texts, 2, 1)
    for text, grams, got in zip(texts, every, picked(spark, texts, 2, 4)):
        assert [p for _, p in grams] == list(range(max(1, len(text.split()) - 1)))
        want = []
        for i in range(max(1, len(grams) - 3)):
            best = min(grams[i : i + 4], key=lambda x: (x[0], -x[1]))
            want += [best] if best not in want else []
        assert got == want


def test_a_shared_passage_shares_a_hash(spark):
    rng = random.Random(3)
    words = lambda n: " ".join(str(rng.random()) for _ in range(n))
    passage = words(12)
    a, b, other = picked(spark, [words(50) + " " + passage + " " + words(9), passage + " " + words(70), words(80)], 5, 8)
    assert {h for h, _ in a} & {h for h, _ in b}
    assert not {h for h, _ in a} & {h for h, _ in other}


def test_next_row_across_ranges(spark):
    ids = random.Random(4).sample(range(-1000, 1000), 90)
    rows = with_next(spark.createDataFrame([(i, i) for i in ids], "id long, v long"), "id", ("v",), 7).collect()
    ordered = sorted(ids, reverse=True)
    assert {r["id"]: r["next"]["v"] for r in rows} == dict(zip(ordered, ordered[1:] + ordered[:1]))
    assert len(rows) == len(ids)


def test_edited_copies(spark, small):
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    docs += [(-1, None), (-2, ""), (-3, "x"), (-4, " \n "), (-5, "漢字" * 40), (-6, "🙂é" * 50)]
    found = {r["doc_id"]: r for r in edited_fingerprints(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    ordered = sorted(docs, reverse=True)
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        text, following = text or "", following or ""
        cut = len(text) // 3
        assert found[i]["edited"] == text[: len(text) - cut] + following[:cut]
        assert found[i]["n_chars"] == len(text)
        assert 0 <= found[i]["near_next"] <= 1
    long = [found[i] for i, t in docs if len(t or "") > 400]
    assert sum(r["near_edited"] for r in long) / len(long) > 0.4
    assert sum(r["near_next"] < 0.1 for r in long) / len(long) > 0.9


def test_one_document_and_none(spark):
    one = edited_fingerprints(spark.createDataFrame([(7, "a b c d e f g h i")], "doc_id long, text string")).collect()
    assert one[0]["near_next"] == 1.0
    assert edited_fingerprints(spark.createDataFrame([], "doc_id long, text string, next int")).collect() == []
