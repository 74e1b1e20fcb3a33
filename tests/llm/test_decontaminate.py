"""Benchmark items planted in documents, whole and edited, and documents without any."""

import random
import re

import pytest

from paylake.llm import decontaminate
from paylake.llm.decontaminate import common, find_leaks


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next(row, x, b)
        assert common(a, b) == row[-1]


def _next(row, x, b):
    out = [0]
    for j, y in enumerate(b):
        out.append(row[j] + 1 if x == y else max(row[j + 1], out[j]))
    return out


def test_every_whole_item_of_a_table_and_nothing_else(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    plain = lambda t: " " + " ".join(re.findall(r"[^\W_]+", (t or "").lower())) + " "
    texts = {r["doc_id"]: plain(r["text"]) for r in docs.collect()}
    want = {(d, r["item_id"]) for r in items.collect() for d, t in texts.items() if plain(r["text"]) in t}
    found = {(r["doc_id"], r["item_id"]): r["shared"] for r in find_leaks(docs, items).collect()}
    assert want and want <= set(found)
    assert {k for k, v in found.items() if v == 1} - want == set()
    assert len(found) <= len(want) * 1.05


def test_edited_items(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(3000)]
    words = lambda n: [vocabulary[int(3000 * rng.random() ** 3)] for _ in range(n)]
    items = [(i, words(rng.randint(15, 120))) for i in range(40)]
    docs, want = [(i, words(rng.randint(0, 400))) for i in range(1000, 1200)], set()
    for i, item in items:
        edited = [w for w in item if rng.random() > 0.1]
        edited[len(edited) // 2 : len(edited) // 2] = words(2)
        docs.append((i, words(rng.randint(0, 99)) + edited + words(rng.randint(0, 99))))
        want.add((i, i))
    frame = lambda rows, name: spark.createDataFrame([(i, " ".join(w), 0) for i, w in rows] + [(-1, None, 0), (-2, "", 0)], f"{name} long, text string, at int")
    found = find_leaks(frame(docs, "doc_id"), frame(items, "item_id"))
    got = {(r["doc_id"], r["item_id"]) for r in found.collect()}
    assert len(got & want) >= 38 and not got - want
    nothing = frame([], "item_id")
    assert find_leaks(frame(docs, "doc_id"), nothing).collect() == find_leaks(frame(docs, "doc_id").limit(0), frame(items, "item_id")).collect() == []


def test_short_items_among_rare_words(spark):
    rng = random.Random(3)
    common_words = [f"word{i}" for i in range(60)]
    items = [rng.sample(common_words, 11) + [f"answer{i}x{j}" for j in range(4)] for i in range(30)]
    usual = [(i, " ".join(rng.choices(common_words, k=200) + [w for x in items for w in x[11:]])) for i in range(100, 120)]
    number = lambda n: [str(rng.randrange(10**12)) for _ in range(n)]
    docs = [(i, " ".join(number(50 + i) + item + number(50))) for i, item in enumerate(items)]
    found = find_leaks(
        spark.createDataFrame(docs + usual, "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string"),
    )
    got = {(r["doc_id"], r["item_id"], r["shared"], r["at"]) for r in found.collect() if r["doc_id"] < 100}
    assert got == {(i, i, 1.0, 50 + i) for i in range(30)}


@pytest.mark.parametrize("size", [decontaminate.INDEX_BYTES, 200_000])
def test_whole_copies_of_thousands_of_items(spark, monkeypatch, size):
    monkeypatch.setattr(decontaminate, "INDEX_BYTES", size)
    rng = random.Random(4)
    items = [(i, " ".join(f"w{rng.randrange(50_000)}" for _ in range(20))) for i in range(4000)]
    docs = [(i, " ".join(text for _, text in items[i : i + 4])) for i in range(0, 4000, 4)]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r["doc_id"], r["item_id"], r["shared"], r["at"]) for r in found.collect()}
    assert got == {(i - i % 4, i, 1.0, i % 4 * 20) for i in range(4000)}


def test_short_items_and_scripts_without_blanks_are_found_word_for_word(spark):
    items = {1: "What is the capital of France? Paris", 2: "法国的首都是哪里？巴黎", 3: "ประเทศไทย เมืองหลวง", 4: "to be", 5: "光合作用把光能转化为化学能，并在叶绿体中制造糖分", 6: "?!"}
    docs = {
        10: "Quiz:\nwhat is the CAPITAL of france -- paris, of course", 11: "What is the capital of all France? Paris", 12: "问：法国的首都是哪里？ 巴黎。", 13: "法国的首都是巴黎",
        14: "กรุงเทพ ประเทศไทยเมืองหลวง", 15: "or not to be to be", 16: "教科书说光合作用把光能转化为化学能，并在叶绿体中制造糖分。", 17: None,
    }
    frame = lambda rows, name: spark.createDataFrame(list(rows.items()), f"{name} long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["shared"], r["at"]) for r in find_leaks(frame(docs, "doc_id"), frame(items, "item_id")).collect()}
    assert found == {(10, 1): (1.0, 1), (12, 2): (1.0, 1), (14, 3): (1.0, 7), (15, 4): (1.0, 2), (16, 5): (1.0, 4)}
