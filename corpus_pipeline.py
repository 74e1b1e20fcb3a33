"""Cleans a document corpus for training: five stages, each working on what the one before kept.

``run(spark, data_dir)`` applies :data:`STAGES` to the documents of a data folder. Every stage's result
is written as Parquet to the session's shared checkpoint folder, and the next stage reads it.

Columns beyond those that a stage needs pass through, whatever their names. Null and empty texts have
no language and go first. Documents are told apart by their id. Those without one are documents of their own
and are judged like all others; rows that share an id stay or go together.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm.columns import row_keys
from paylake.llm.decontaminate import find_leaks
from paylake.llm.language_id import UNKNOWN, identify_languages, train
from paylake.llm.mixture import mix_sources
from paylake.llm.simhash_dedup import near_duplicates
from paylake.llm.substring_dedup import remove_repeated_passages
from paylake.llm.words import WORD
from paylake.sources.storage import new_folder
from paylake.sources.tables import load


def whole(docs: DataFrame) -> DataFrame:
    """Id, text and the whole row as ``document``, so that no column's name meets one of an operator."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def with_text(docs: DataFrame, columns: list[str], text: Column) -> list[Column]:
    """The columns of ``document`` with another text and its length."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return [changed.get(c, docs["document"][c]).alias(c) for c in columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters, and those less than a third of which reads like a language of the corpus.

    Those are texts in languages that ``lang`` never names, and random letters. Texts in two languages,
    such as one with a foreign notice or quotation, stay.
    """
    found = identify_languages(whole(docs), train(docs), carry=("document",))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 1 / 3) & (F.col("known") >= 1 / 3)).select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every group of near duplicates."""
    keyed = row_keys(docs)
    groups = near_duplicates(keyed.select("key", "document.text"), shingle=3, max_bits=3, id_col="key")
    return keyed.join(groups.where("key = component_id").select("key"), "key", "left_semi").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that occur earlier; a document that loses words has one blank between the rest.

    Documents of which nothing is left go.
    """
    kept = remove_repeated_passages(whole(docs), width=20, carry=("document",)).where("n_words > n_removed")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("document.text"))
    return kept.select(with_text(kept, docs.columns, text))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    keyed = row_keys(docs)
    leaks = find_leaks(keyed.select("key", "document.text"), load(spark, data_dir, "benchmark"), id_col="key")
    return keyed.join(leaks.select("key").distinct(), "key", "left_anti").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents so that sources meet their weights; ``copy`` numbers the repeats.

    The one document per source that is taken in part is cut after the words taken. Rows that share an
    id are taken as often as the one taken most.
    """
    keyed = row_keys(docs)
    mixed = mix_sources(keyed.select("key", "document.text", "document.source"), weights=(5, 2, 1), share=1.5, most=2, id_col="key").where("taken > 0")
    mixed = mixed.groupBy("key").agg(F.max(F.struct("taken", "size")).alias("most")).select("key", "most.*")
    copies = keyed.join(mixed, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    first = F.array_join(F.slice(F.regexp_extract_all("document.text", F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    text = F.when(words < F.col("size"), first).otherwise(F.col("document.text"))
    return copies.select(*with_text(copies, [c for c in docs.columns if c != "copy"], text), "copy")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mixture", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of a data folder after all stages."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, f"corpus/{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
