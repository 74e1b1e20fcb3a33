"""How corpus filters overlap: what each removes, in every order in which they could be applied.

``profile_texts`` measures each text in one pass over its bytes; filters are conditions on those measures.
``audit_filters`` then needs one number per combination of failed filters. Every order's steps follow
from those few numbers, so documents are read once, however many orders there are.
"""

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.llm.spans import MARKS, POINT, first_equal, scan, transducer
from paylake.llm.words import chunks
from paylake.sources.storage import materialize

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
MEASURES = ("n_words", "n_distinct", "n_points", "n_capitals", "n_symbols")


def measure(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """One row per text with its :data:`MEASURES`."""
    found = scan(texts, table)
    words = np.diff(found.words)
    text = np.repeat(np.arange(len(texts)), words)
    new = first_equal(found.data, found.starts, found.ends, text) == np.arange(len(text))
    distinct = np.bincount(text[new], minlength=len(texts))
    return np.stack([words, distinct, found.count(POINT) - 1, found.count(MARKS[0]), found.count(MARKS[1])], axis=1)


def profile_texts(docs: DataFrame, carry: tuple[str, ...] = (), symbols: str = "#$%&*|", text_col: str = "text") -> DataFrame:
    """One row per document: words, distinct words, code points, capitals A-Z and ``symbols`` (ASCII), and the ``carry`` columns.

    Words are runs without ASCII white space and differ by case. A null text counts as an empty one,
    for which all measures are 0. An empty table gives an empty result.
    """
    table = transducer(marks=(CAPITALS, symbols.encode("ascii")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(part, table) for part in chunks(batch["text"])]
            found = np.concatenate(found) if found else np.zeros((0, len(MEASURES)), np.int64)
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in found.T), batch["rest"]], names=[*MEASURES, "rest"])

    docs = docs.select(F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("rest"))
    schema = ", ".join(f"{m} long" for m in MEASURES) + f", rest {docs.schema['rest'].dataType.simpleString()}"
    return docs.mapInArrow(run, schema).select(*MEASURES, *[F.col(f"rest.{c}").alias(c) for c in carry])


def mark_copies(docs: DataFrame, digest_col: str, id_col: str) -> DataFrame:
    """Adds ``copied`` to rows with ids: whether a row with a smaller id has the same digest."""
    first = docs.groupBy(digest_col).agg(F.min(id_col).alias(id_col)).withColumn("first", F.lit(True))
    return docs.join(first, [digest_col, id_col], "left").withColumn("copied", F.col("first").isNull()).drop("first")


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column]) -> DataFrame:
    """One row per part, order of the filters and step.

    ``filters`` has the condition under which a row fails, by one-letter name; null counts as passed.
    ``losses`` counts among the removed rows those that meet a condition. Further columns: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (fails this filter but went before), ``unique_fails`` (fails
    only this one) and ``shapley``, what the filter removes summed over all orders. The number of orders
    is the factorial of the number of filters, which is why more than seven are refused. Without rows
    there are no parts and the result is empty.
    """
    if len(filters) > 7:
        raise ValueError("more than seven filters have too many orders")
    bits = {name: 1 << i for i, name in enumerate(filters)}
    failed = sum((F.when(c, bits[name]).otherwise(0) for name, c in filters.items()), F.lit(0))
    counts = [F.count(F.lit(1)).alias("n"), *[F.count_if(c).alias(name) for name, c in losses.items()]]
    cells = rows.groupBy(part.alias("part"), failed.alias("failed")).agg(*counts)

    steps = [
        ("".join(order), i + 1, bits[name], sum(bits[x] for x in order[:i]))
        for order in permutations(filters) for i, name in enumerate(order)
    ]
    plan = rows.sparkSession.createDataFrame([(n, *s) for n, s in enumerate(steps)], "n_step int, filter_order string, step int, own int, earlier int")
    cells = cells.withColumn("n_step", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(F.broadcast(plan), "n_step")

    own, earlier = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0
    total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0)).cast("long")
    turns = F.lit(factorial(len(filters))) / F.greatest(F.bit_count("failed"), F.lit(1))
    return cells.groupBy("part", "filter_order", "step").agg(
        total("n", ~own & ~earlier).alias("kept"),
        total("n", own & ~earlier).alias("removed"),
        total("n", own & earlier).alias("redundant"),
        total("n", F.col("failed") == F.col("own")).alias("unique_fails"),
        *[total(name, own & ~earlier).alias(name) for name in losses],
        F.coalesce(F.sum(F.when(own, F.col("n") * turns.cast("long"))), F.lit(0)).alias("shapley"),
    )


def audit_corpus_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over ``doc_id, text, lang``, with the good and the toxic documents lost.

    A: under 100 words. B: under 80% distinct words. C: over 10% capitals. D: any of ``#$%&*|``. E: the
    text of a smaller id, so never a row without an id. Parts are languages; a null one counts as the
    empty string. A document counts as good or toxic if any of its labels says so. Repeated rows count as
    often as they occur.
    """
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    measured = materialize(profile_texts(docs, carry=("doc_id", "lang", "digest")))
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    named, unnamed = measured.where("doc_id is not null"), measured.where("doc_id is null")
    rows = mark_copies(named, "digest", "doc_id").join(labels, "doc_id", "left").unionByName(unnamed, allowMissingColumns=True)
    filters = {
        "A": F.col("n_words") < 100,
        "B": 100 * F.col("n_distinct") < 80 * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
        "E": F.col("copied"),
    }
    return audit_filters(rows, filters, F.coalesce("lang", F.lit("")), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


#: The same audit in DuckDB's SQL.
FILTER_AUDIT_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id
), failing AS (
    SELECT part, coalesce(good, false) AS good, coalesce(toxic, false) AS toxic,
           map {
               'A': len(words) < 100,
               'B': 100 * len(list_distinct(words)) < 80 * len(words),
               'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
               'D': regexp_matches(text, '[#$%&*|]'),
               'E': doc_id > min(doc_id) OVER (PARTITION BY text)
           } AS fails
    FROM texts LEFT JOIN labelled USING (doc_id)
), cells AS (
    SELECT part, fails, count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic FROM failing GROUP BY part, fails
), orders(name) AS (
    SELECT '' UNION ALL
    SELECT name || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS l(letter) WHERE NOT contains(name, letter)
), steps AS (
    SELECT name AS filter_order, step::INT AS step, name[step] AS own, string_split(name[:step - 1], '') AS earlier
    FROM orders, range(1, 6) AS s(step) WHERE length(name) = 5
), judged AS (
    SELECT *, fails[own] AS own_fails, len(list_filter(earlier, lambda x: x <> '' AND fails[x])) > 0 AS gone,
           len(list_filter(map_values(fails), lambda x: x)) AS n_fails
    FROM cells, steps
), report AS (
    SELECT part, filter_order, step, own,
           sum(n) FILTER (NOT own_fails AND NOT gone) AS kept, sum(n) FILTER (own_fails AND NOT gone) AS removed,
           sum(n) FILTER (own_fails AND gone) AS redundant, sum(n) FILTER (own_fails AND n_fails = 1) AS unique_fails,
           sum(good) FILTER (own_fails AND NOT gone) AS good_lost, sum(toxic) FILTER (own_fails AND NOT gone) AS toxic_lost
    FROM judged GROUP BY part, filter_order, step, own
)
SELECT part, filter_order, step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, own), 0)::BIGINT AS shapley
FROM report
"""
