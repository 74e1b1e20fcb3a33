"""Fingerprints and groups of near duplicates against plain Python."""

import random
import re

import numpy as np
import pytest
import xxhash

from paylake.llm.graphs import components
from paylake.llm.simhash_dedup import fingerprint, near_duplicates, near_links


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def close_pairs(values, bits):
    x = np.array(values, dtype=np.int64)
    i, j = np.nonzero(np.bitwise_count((x[:, None] ^ x[None, :]).view(np.uint64)) <= bits)
    return [(values[a], values[b]) for a, b in zip(i, j) if a < b]


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "a b c", "É é Ê x y É é Ê x", "w " * 70_000])
def test_fingerprint(text):
    assert fingerprint(text, 3) == plain_fingerprint(text, 3)


@pytest.mark.parametrize("leaf", [8, 40, 5000])
def test_links_connect_exactly_the_close_fingerprints(spark, leaf):
    rng = random.Random(leaf)
    values = {rng.getrandbits(64) for _ in range(900)}
    for v in list(values)[:120]:
        for _ in range(rng.randint(1, 4)):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.add(v)
    values = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    df = spark.createDataFrame([(v,) for v in values], "fp long")
    links = near_links(df, 3, leaf=leaf).collect()
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)) for r in links)
    assert roots(values, [(r["a"], r["b"]) for r in links]) == roots(values, close_pairs(values, 3))


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 99), (100, 101), (7, 7), (200, 200)]
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {99: 99, 100: 99, 101: 99}


def test_groups_of_a_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang").collect()
    rows = [(r["doc_id"] + 10, r["text"]) for r in docs] + [(1, None), (2, ""), (3, docs[5]["text"]), (4, docs[5]["text"])]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {i: plain_fingerprint(t, 3) for i, t in rows}
    assert {r["doc_id"]: r["fp"] % 2**64 for r in found} == prints
    ids = sorted(prints)
    pairs = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {r["doc_id"]: r["component_id"] for r in found} == roots(ids, pairs)


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string, fp int")).collect() == []
