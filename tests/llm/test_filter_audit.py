"""The filter audit against its reference SQL, and word spans against plain Python, on odd texts."""

import os
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.llm import jobs
from paylake.llm.filter_audit import CAPITALS, FILTER_AUDIT_SQL, audit_corpus_filters, audit_filters, measure
from paylake.llm.spans import first_equal, scan, transducer

ALPHABET = st.sampled_from(["a", "B", "é", "語", "\U0001F600", " ", "\t", "\n", "\r", "\x1c", "#", "|", "\xa0", "ab" * 20, "x" * 70])


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    text = text or ""
    return [len(words), len(set(words)), len(text), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text))]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(ALPHABET, max_size=30).map("".join)), max_size=6))
def test_measures_equal_a_plain_count(texts):
    found = measure(pa.array(texts, pa.string()), transducer(marks=(CAPITALS, b"#$%&*|")))
    assert found.tolist() == [plain(t) for t in texts]


def test_first_equal_keeps_groups_apart():
    found = scan(pa.array(["b a b", "a b b"]), transducer())
    assert first_equal(found.data, found.starts, found.ends, np.array([0, 0, 0, 1, 1, 1])).tolist() == [0, 1, 0, 3, 4, 4]
    assert first_equal(found.data, found.starts, found.ends, np.zeros(6, int)).tolist() == [0, 1, 0, 1, 0, 0]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_report_equals_its_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    con = duckdb.connect()
    for table in ("documents", "labels"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    got = sorted(tuple(r) for r in jobs.filter_audit(spark, folder).collect())
    assert got and got == sorted(con.execute(FILTER_AUDIT_SQL).fetchall())


def test_rows_without_ids_and_empty_tables(spark):
    docs = spark.createDataFrame(
        [(None, "same", "en", 1), (2, "same", "en", 1), (1, "same", None, 1), (1, "same", None, 1), (3, None, "", 1), (4, "", "", 1)],
        "doc_id long, text string, lang string, n_words int",
    )
    labels = spark.createDataFrame([(2, 1, 1), (2, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {(r["part"], r["filter_order"], r["step"]): r for r in audit_corpus_filters(docs, labels).collect()}
    assert len(rows) == 2 * 600
    first = {part: rows[part, "EABCD", 1] for part in ("en", "")}
    assert [(r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) for r in first.values()] == [(1, 1, 1, 1), (3, 1, 0, 0)]
    assert audit_corpus_filters(docs.limit(0), labels).collect() == []
    assert {r["good_lost"] for r in audit_corpus_filters(docs, labels.limit(0)).collect()} == {0}


def test_too_many_filters_are_refused(spark):
    with pytest.raises(ValueError):
        audit_filters(spark.range(1), {c: F.lit(True) for c in "ABCDEFGH"}, F.lit(""), {})
