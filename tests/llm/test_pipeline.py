"""The corpus pipeline over a whole table, stage by stage."""

import random
import re

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_every_stage_takes_effect_and_keeps_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", "en", "a", 0), (-3, "12 34", "en", "a", 5)], docs.schema)
    kept = docs.union(odd)
    size = lambda df: (df.count(), df.selectExpr("sum(length(text))").first()[0])
    for name, stage in STAGES:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == before.columns + ["copy"] * (name == "source_mixture")
        kept = kept.checkpoint()
        assert size(kept) != size(before), name
        if name == "language_id":
            assert kept.count() >= 0.97 * docs.count()
            assert kept.where("doc_id < 0").count() == 0
        if name == "benchmark_leaks":
            assert kept.count() >= 0.9 * before.count()
            items = [" ".join(r["text"].split()) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
            assert not any(i in re.sub(r"\s+", " ", r["text"]) for r in kept.collect() for i in items)


def test_a_run_with_stored_stages(spark, small):
    found = run(spark, small)
    assert found.where("text is null or copy is null").count() == 0
    assert found.count() == found.select("doc_id", "copy").distinct().count() > 0


def test_rows_without_ids_are_judged_like_all_others(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 300")
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    texts = lambda df: sorted(r["text"] for r in df.select("text").collect())
    for name, stage in STAGES[:-1]:
        named, nameless = stage(spark, docs, folder), stage(spark, unnamed, folder)
        if name == "repeated_passages":
            assert nameless.count() >= 0.95 * named.count()
        else:
            assert texts(nameless) == texts(named), name
    _, mix = STAGES[-1]
    assert 0.8 < mix(spark, unnamed, folder).count() / mix(spark, docs, folder).count() < 1.25


def test_unlearned_languages_and_random_letters_go(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null")
    known = docs.where("lang = 'en' and n_chars between 300 and 900").first()["text"]
    russian, chinese = "погода была хорошая и мы гуляли вдоль реки с нашими друзьями", "今天天气很好我们和朋友一起沿着河边散步"
    rng = random.Random(1)
    noise = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=500))
    made_up = {-1: russian, -2: chinese, -3: noise, -4: known + " " + russian * (len(known) // len(russian)), -5: known}
    odd = spark.createDataFrame([(i, t, None, "a", len(t)) for i, t in made_up.items()], docs.schema)
    kept = STAGES[0][1](spark, docs.union(odd), folder)
    assert {r["doc_id"] for r in kept.where("doc_id < 0").collect()} == {-4, -5}
