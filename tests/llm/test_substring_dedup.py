"""Repeated passages against a plain Python search over word sequences."""

import random

import numpy as np
from pyspark.sql import functions as F

from paylake.llm.substring_dedup import pack, remove_repeated_passages, unpack

SCHEMA = "doc_id long, text string, block string, lang string"


def by_hand(docs, width):
    seen, out = set(), {}
    for i, text in sorted(docs):
        words = (text or "").encode().split()
        covered = set()
        for k in range(len(words) - width + 1):
            window = tuple(words[k : k + width])
            if window in seen:
                covered.update(range(k, k + width))
            seen.add(window)
        kept = [w for k, w in enumerate(words) if k not in covered]
        out[i] = (len(words), len(covered), b" ".join(kept).decode())
    return out


def found(spark, docs, width):
    df = spark.createDataFrame([(i, t, "x", None) for i, t in docs], SCHEMA)
    rows = remove_repeated_passages(df, width=width, carry=("lang", "block")).collect()
    assert all(r["block"] == "x" and r["lang"] is None for r in rows)
    return {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in rows}


def test_repeats_match_a_plain_search(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", " x", "字", "d,"]
    docs = [(i * 397 - 900, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(40)]
    docs += [(90_000, docs[3][1]), (90_001, docs[3][1]), (5, None), (6, ""), (7, " \t\n\x0b"), (8, "a\x0bb  c\r\nd " * 9)]
    assert found(spark, docs, 4) == by_hand(docs, 4)


def test_a_long_text_and_a_repeat_inside_it(spark):
    rng = random.Random(6)
    words = [f"w{rng.randint(0, 10**6)}" for _ in range(400_000)]
    docs = [(1, " ".join(words)), (2, " ".join(words[1000:1050])), (3, " ".join(words[:30] + ["new"] + words[:30]))]
    assert found(spark, docs, 20) == by_hand(docs, 20)


def test_an_empty_table_gives_no_rows(spark):
    assert found(spark, [], 20) == {}


def test_packing_is_reversible():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 999, dtype=np.uint64))
    assert (unpack(pack(keys)) == keys).all()
    assert len(unpack(pack(keys[:0]))) == 0


def test_every_document_of_a_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    want = by_hand([(r["doc_id"], r["text"]) for r in docs.collect()], 20)
    got = remove_repeated_passages(docs, width=20)
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in got.collect()} == want
    assert got.agg(F.sum("n_removed")).first()[0] > 0
