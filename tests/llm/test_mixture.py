"""Targets against plain Python, and what the rounding promises."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paylake.llm.mixture import mix_sources, numbered, pivot


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        rest = sum(w for s, w in weight.items() if s not in full)
        level = (total - sum(most * sizes[s] for s in full)) / rest if rest else 0
        more = {s for s in sizes if s not in full and weight[s] * level > most * sizes[s]}
        if not more:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in sizes}
        full |= more


def check(rows):
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    want = targets(sizes)
    for s, words in sizes.items():
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 1
    assert all(r["source_size"] == sizes[r["source"]] for r in rows)


@pytest.mark.parametrize("group", [3, 50_000])
def test_sources_meet_their_targets(spark, group):
    rng = random.Random(group)
    names = ["s0"] * 30 + ["S1", "é", "", None, "z", "tiny", "s9", "\U0001f642", "\uff5a"]
    docs = [(i, "w " * rng.choice([0, 1, 3, 40, 900]), rng.choice(names)) for i in range(400)] + [(-1, None, "none"), (-2, "one", "tiny")]
    df = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = mix_sources(df, group=group)
    rows = found.join(df.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(docs)
    check(rows)
    assert sorted(found.collect()) == sorted(mix_sources(df.repartition(5), group=group).collect())


def test_expectations_are_kept():
    rng = random.Random(1)
    sizes, shares, sums = [5, 1, 9, 30, 2], [0.3] * 5, [0.0] * 5
    for _ in range(20_000):
        out = pivot(sizes, shares, [rng.random() for _ in sizes])
        assert sum(0 < x < 1 for x in out) <= 1
        assert sum(x * n for x, n in zip(out, sizes)) == pytest.approx(0.3 * sum(sizes))
        sums = [a + b for a, b in zip(sums, out)]
    assert [x / 20_000 for x in sums] == pytest.approx(shares, abs=0.02)


def test_tables_without_words(spark):
    schema = "doc_id long, text string, source string, size int"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    assert [r["taken"] for r in mix_sources(spark.createDataFrame([(1, None, None, 1), (2, " ", "a", 1)], schema)).collect()] == [0, 0]


def test_equal_ids_and_missing_ids_spread_over_groups(spark):
    rows = [(7, "a b c", "s")] * 300 + [(None, "a b c", "s")] * 300 + [(i, "a b c", "s") for i in range(300)] + [(900, "d " * 5000, "t")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    equal = numbered(df.select("doc_id", "text"), 64).groupBy("doc_id", "text").agg(F.count("*").alias("n"), F.countDistinct("copy").alias("d"), F.max("copy").alias("m")).collect()
    assert all(r["n"] == r["d"] == r["m"] + 1 for r in equal) and sum(r["n"] for r in equal) == len(rows)
    found = mix_sources(df, group=50, share=0.5).where("size = 3").collect()
    assert len(found) == 900 and abs(sum(r["taken"] for r in found) - found[0]["target"]) <= 1
    shares = [sum(r["taken"] for r in found if key(r["doc_id"])) / sum(r["size"] for r in found if key(r["doc_id"])) for key in (lambda i: i == 7, lambda i: i is None)]
    rate = found[0]["target"] / found[0]["source_size"]
    assert all(abs(s - rate) < 0.2 for s in shares)
