"""The corpus operators applied to the tables of a data folder; each job takes (spark, data_dir)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.llm import html_extract, line_quality
from paylake.llm.decontaminate import find_leaks
from paylake.llm.filter_audit import audit_corpus_filters
from paylake.llm.html_extract import extract_main_text
from paylake.llm.language_id import identify_languages, train
from paylake.llm.lexical_search import rank_documents
from paylake.llm.license_scan import find_licenses
from paylake.llm.mixture import mix_sources
from paylake.llm.simhash_dedup import near_duplicates
from paylake.llm.substring_dedup import remove_repeated_passages
from paylake.llm.token_count import count_tokens
from paylake.llm.url_filter import Rule, judge_urls
from paylake.llm.winnow import edited_fingerprints
from paylake.sources.tables import load


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document once passages of 20 words or more that occur earlier are removed."""
    kept = remove_repeated_passages(load(spark, data_dir, "documents"), width=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates that it belongs to."""
    found = near_duplicates(load(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it passes a context of 4,096 tokens.

    ``tokenizers`` is the folder of ``piece_bpe_32k.model``, by default $TOKENIZER_DIR.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(load(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model", limit=4096)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources meet weights of 5, 2 and 1 in turn."""
    return mix_sources(load(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)


URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's URL, by rules first and host reputation otherwise.

    A host's reputation comes from those of its pages, and of related hosts, that a rule blocks or allows.
    """
    return judge_urls(load(spark, data_dir, "pages"), rules=URL_RULES)


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprint of each document and of an edited copy, with their likeness.

    The fingerprint column digests the picked hashes in order of their position.
    """
    found = edited_fingerprints(load(spark, data_dir, "documents"), k=5, window=8)
    digest = lambda picked: F.sha2(F.array_join(F.transform(picked, lambda x: F.shiftright(x, 31)), " "), 256)
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digest("picks").alias("fingerprint"),
        digest("edited_picks").alias("edited_fingerprint"), "near_edited", "near_next",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from training."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in documents, with how much of the notice is there."""
    return find_licenses(load(spark, data_dir, "documents"), contained=0.8)


def html_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of each page, without what surrounds it."""
    pages = load(spark, data_dir, "pages")
    found = extract_main_text(pages, html_extract.train(pages), carry=("url",))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return find_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each language's documents, in every order of the filters."""
    return audit_corpus_filters(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by weighted terms."""
    return rank_documents(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"), best=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a quarter of the documents is held out from training."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = load(spark, data_dir, "labels").select("doc_id", "quality").where(~held_out).distinct()
    found = line_quality.score_quality(docs, line_quality.train(docs.join(labels, "doc_id")), carry=("doc_id",))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
