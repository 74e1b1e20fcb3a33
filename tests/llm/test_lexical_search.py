"""Ranked search against its reference SQL and, for the accumulator limit, against plain sums."""

import os

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from paylake.llm import jobs
from paylake.llm.lexical_search import RANKED_SEARCH_SQL, Queries, best_of_block, rank_documents, terms_of


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ranking_equals_its_sql(spark, data_root, folder):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, table)}.parquet')")
    got = [tuple(r) for r in jobs.ranked_search(spark, os.path.join(data_root, folder)).collect()]
    key = lambda r: [(x is None, x) for x in r]
    assert got and sorted(got, key=key) == sorted(con.execute(RANKED_SEARCH_SQL).fetchall(), key=key)


def test_terms_end_at_ascii_signs_and_fold_only_ascii_capitals():
    known = pa.array(["a1", "Éa", "x"])
    numbers, rows = terms_of(pa.array(["A1-Éa é", None, "", "x\x7fX_\x00xx"]), known)
    assert (numbers.tolist(), rows.tolist()) == ([0, 1, -1, 2, 2, -1], [0, 3, 3, 3, 6])


@pytest.mark.parametrize("seed", range(30))
def test_limited_accumulators_find_the_best_documents(seed):
    rng = np.random.default_rng(seed)
    n_docs, n_terms, best = 200, 12, 5
    ids, weights = rng.permutation(n_docs), np.sort(rng.integers(0, 5000, n_terms))
    pairs = np.flatnonzero(rng.random(n_docs * n_terms) < np.tile(np.linspace(0.9, 0.01, n_terms), n_docs))
    doc, term = np.divmod(pairs, n_terms)
    parts = rng.integers(1, 4, len(pairs))
    own = [rng.choice(n_terms, 6, replace=False) for _ in range(4)]
    queries = Queries(pa.array([""] * n_terms), own, [rng.integers(1, 3, 6) for _ in own])
    for query, top, scores in best_of_block(queries, weights, best, ids, doc, term, parts):
        times = np.zeros(n_terms, np.int64)
        times[own[query]] = queries.times[query]
        want = np.bincount(doc, weights=parts * weights[term] * times[term], minlength=n_docs).astype(int)
        order = [i for i in np.lexsort((ids, -want)) if want[i] > 0][:best]
        assert (top.tolist(), scores.tolist()) == (order, want[order].tolist())


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, "red fox"), (1, "red fox"), (None, "red fox"), (2, None), (3, ""), (4, "!?"), (5, "blue"), (6, "grey owl"), (7, "green " * 5000)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(1, "Red!"), (1, "Red!"), (2, None), (3, ""), (4, "??"), (None, "owl"), (5, "absent")], "item_id long, text string")
    found = [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).orderBy("item_id", "rank").collect()]
    assert found == [(None, 1, 6), (1, 1, 1), (1, 2, 1), (1, 3, None)]
    assert rank_documents(docs.limit(0), items).collect() == rank_documents(docs, items.limit(0)).collect() == []
