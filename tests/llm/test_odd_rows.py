"""Rows without ids, repeated rows, and extra columns named like those of the operators."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from paylake.llm import jobs

CLASHING = (
    "_", "id", "fp", "size", "taken", "target", "source_size", "rest", "block", "n_words", "n_removed", "kept", "lang_pred", "score", "spans",
    "share", "whole", "document", "component_id", "most", "at", "item", "next", "range", "picks", "edited", "host", "path", "rule", "verdict", "bad",
    "label", "lines", "digest", "part", "query", "rank", "n", "terms", "times",
)
KEYS = {"documents": "doc_id", "pages": "page_id", "benchmark": "item_id", "labels": "doc_id"}


@pytest.fixture(scope="module")
def folder(spark, odd, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("odd"))
    for table, key in KEYS.items():
        rows = spark.read.parquet(f"{odd}/{table}.parquet").orderBy(key).limit(150)
        unnamed = rows.limit(4).withColumn(key, F.lit(None).cast(rows.schema[key].dataType))
        rows.union(rows.limit(9)).union(unnamed).withColumns({c: F.lit(c) for c in CLASHING}).write.parquet(os.path.join(out, f"{table}.parquet"))
    return out


@pytest.mark.parametrize("job", [
    jobs.substring_dedup, jobs.language_id, jobs.source_mixture, jobs.token_counts, jobs.fingerprints, jobs.simhash_dedup, jobs.url_filter, jobs.html_text,
    jobs.quality_scores,
])
def test_each_row_keeps_a_row(spark, folder, job):
    table = "pages" if job in (jobs.url_filter, jobs.html_text) else "documents"
    ids = spark.read.parquet(f"{folder}/{table}.parquet").select(KEYS[table]).collect()
    assert Counter(r[0] for r in job(spark, folder).collect()) == Counter(r[0] for r in ids)


@pytest.mark.parametrize("job", [jobs.filter_audit, jobs.ranked_search])
def test_reports_ignore_other_columns(spark, folder, job):
    plain = folder + "/plain"
    for table, columns in {"documents": ["doc_id", "text", "lang"], "labels": ["doc_id", "quality", "toxic"], "benchmark": ["item_id", "text"]}.items():
        spark.read.parquet(f"{folder}/{table}.parquet").select(columns).write.mode("ignore").parquet(f"{plain}/{table}.parquet")
    rows = Counter(job(spark, folder).collect())
    assert rows and rows == Counter(job(spark, plain).collect())


@pytest.mark.parametrize("job", [jobs.license_scan, jobs.benchmark_leaks])
def test_searches_name_each_match_once(spark, folder, job):
    found = [tuple(r)[:2] for r in job(spark, folder).collect()]
    assert found and len(found) == len(set(found))


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_pass_other_columns_through(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = stage(spark, docs, folder)
    assert set(kept.columns) - {"copy"} == set(docs.columns)
    rows = kept.collect()
    assert rows and all(r[c] == c for r in rows for c in CLASHING)
    assert stage(spark, docs.limit(0), folder).collect() == []
