"""Ranked search for many queries at once over all documents, with exact integer scores.

One pass over the texts keeps, for each document, its length and how often the queries' terms occur in
it. Each task then scores its documents term by term, rarest term first. A document gets an accumulator
when a term adds to its score, but only as long as the terms still to come could lift a new one into
the best so far; after that, the terms only update documents that have one. Each task hands on its
best documents per query, from which the overall best are taken.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.spans import first_equal, scan, transducer
from paylake.llm.words import chunks
from paylake.sources.storage import new_folder

#: Terms are runs of ASCII letters and digits and of characters beyond ASCII.
TERMS = transducer(bytes(b for b in range(128) if not chr(b).isalnum()))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
#: Text scanned at a time: the queries' terms are entered into the hash table once for each piece.
PIECE = 8_000_000
#: Query text that is sent to the executors at once; more queries take several passes.
QUERY_BYTES = 8_000_000
#: Documents scored at a time.
BLOCK = 50_000
#: Tasks whose candidates are ranked together before the last ranking.
SHARES = 1000


def terms_of(texts: pa.Array, known: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Number of each term of a column, and each text's first term (one entry more than texts).

    The number is the term's place in ``known`` (distinct lower-case terms), or -1 for other terms.
    Without ``known``, equal terms have the number of the first of them.
    """
    n = 0 if known is None else len(known)
    texts = texts.cast(pa.large_string())
    found = scan(texts if known is None else pa.concat_arrays([known.cast(pa.large_string()), texts]), TERMS, LOWER)
    first = first_equal(found.data, found.starts, found.ends, np.zeros(len(found.starts), np.int64))
    if known is None:
        return first, found.words
    return np.where(first[n:] < n, first[n:], -1), found.words[n:] - n


@dataclass(frozen=True)
class Queries:
    """Distinct terms of a set of queries; query i has the terms ``of[i]``, each ``times[i]`` times."""

    terms: pa.Array
    of: list[np.ndarray]
    times: list[np.ndarray]

    @classmethod
    def build(cls, texts: list[str | None]) -> "Queries":
        column = pa.array(texts, pa.large_string())
        found = scan(column, TERMS, LOWER)
        numbers, rows = terms_of(column)
        distinct, numbers = np.unique(numbers, return_inverse=True)
        terms = [found.data[found.starts[i] : found.ends[i]].tobytes().decode() for i in distinct.tolist()]
        own = [np.unique(numbers[a:b], return_counts=True) for a, b in zip(rows, rows[1:])]
        return cls(pa.array(terms, pa.large_string()), [o[0] for o in own], [o[1] for o in own])


def count_terms(docs: DataFrame, terms: pa.Array) -> DataFrame:
    """``id, n, terms, times`` of each document with a term: its length in terms, and its known terms with how often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in chunks(batch["text"], PIECE):
                numbers, rows = terms_of(part, terms)
                hits = np.flatnonzero(numbers >= 0)
                keys = (np.searchsorted(rows, hits, side="right") - 1) * len(terms) + numbers[hits]
                keys, times = np.unique(keys, return_counts=True)
                doc, term = np.divmod(keys, max(1, len(terms)))
                offsets = pa.array(np.searchsorted(doc, np.arange(len(part) + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(t))) for x, t in ((term, np.int32), (times, np.int64))]
                ids = batch["id"].slice(done, len(part))
                found = pa.RecordBatch.from_arrays([ids, pa.array(np.diff(rows)), *lists], names=["id", "n", "terms", "times"])
                yield found.filter(pc.greater(found["n"], 0))
                done += len(part)

    return docs.mapInArrow(run, "id long, n long, terms array<int>, times array<long>")


def best_of_block(
    queries: Queries, weights: np.ndarray, best: int, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, parts: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query, documents and scores of the ``best`` documents of a block, for each query.

    ``doc``, ``term`` and ``parts`` say how much a term of weight 1 adds to a document's score. Ties go to
    the smaller id.
    """
    order = np.lexsort((doc, term))
    doc, term, parts = doc[order], term[order], parts[order]
    first = np.searchsorted(term, np.arange(len(weights) + 1))
    highest = np.zeros(len(weights), np.int64)
    full = np.flatnonzero(np.diff(first))
    highest[full] = np.maximum.reduceat(parts, first[full]) if len(full) else 0
    scores = np.zeros(len(ids), np.int64)
    for query, (own, times) in enumerate(zip(queries.of, queries.times)):
        gain = weights[own] * times
        use = np.flatnonzero((gain > 0) & (highest[own] > 0))
        use = use[np.argsort(-weights[own[use]], kind="stable")]
        bounds = np.cumsum((gain * highest[own])[use][::-1])[::-1]
        live, grow = np.zeros(0, np.int64), True
        for t, bound in zip(use.tolist(), bounds.tolist()):
            a, b = first[own[t]], first[own[t] + 1]
            if grow and len(live) >= best:
                grow = np.partition(scores[live], -best)[-best] <= bound
            if grow:
                fresh = doc[a:b][scores[doc[a:b]] == 0]
                scores[doc[a:b]] += gain[t] * parts[a:b]
                live = np.concatenate([live, fresh])
            elif len(live) * 8 < b - a:
                at = a + np.minimum(np.searchsorted(doc[a:b], live), b - a - 1)
                scores[live] += np.where(doc[at] == live, gain[t] * parts[at], 0)
            else:
                old = scores[doc[a:b]] > 0
                scores[doc[a:b][old]] += gain[t] * parts[a:b][old]
        top = live
        if len(top) > best:
            top = top[scores[top] >= np.partition(scores[top], -best)[-best]]
        top = top[np.lexsort((ids[top], -scores[top]))[:best]]
        yield query, top, scores[top].copy()
        scores[live] = 0


def rank_documents(
    docs: DataFrame, items: DataFrame, best: int = 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``best`` documents for each item: item id, ``rank`` from 1, document id and ``score``.

    Documents that share no weighted term with an item are not listed for it, so an item can have fewer
    rows, and null or empty texts have none on either side. Equal scores rank by id, rows without an id
    last. Repeated documents rank as often as they occur; repeated items count once, and items that share an id but not
    a text are ranked separately. An empty table on either side gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text <> ''").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // QUERY_BYTES)
    kind = items.schema["item"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"item {kind}, rank int, id long, score long")
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).collect()
        found = found.union(_search(docs, rows, best, kind))
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search(docs: DataFrame, rows: list, best: int, kind: str) -> DataFrame:
    queries = Queries.build([r["text"] for r in rows])
    path = new_folder(docs.sparkSession, "term_counts")
    count_terms(docs, queries.terms).write.parquet(path)
    counted = docs.sparkSession.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(queries.terms), np.int64)
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        held[r["term"]] = r["n"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = np.zeros((0, 3), np.int64)
        for block in _blocks(batches):
            ids = pc.fill_null(block["id"], np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            norm = 75 + 25 * block["n"].to_numpy(zero_copy_only=False) * n_docs // n_terms
            doc = np.repeat(np.arange(len(ids)), pc.list_value_length(block["terms"]).to_numpy(zero_copy_only=False))
            term, times = (pc.list_flatten(block[c]).to_numpy(zero_copy_only=False) for c in ("terms", "times"))
            parts = 1_000_000_000 * times // (1000 * times + 12 * norm[doc])
            doc, term, parts = doc[parts > 0], term[parts > 0], parts[parts > 0]
            new = [
                np.stack([np.full(len(top), query), ids[top], scores], axis=1)
                for query, top, scores in best_of_block(queries, weights, best, ids, doc, term, parts)
            ]
            leaders = _leaders(np.concatenate([leaders, *new]), best)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in leaders.T], names=["query", "id", "score"])

    found = counted.mapInArrow(run, "query long, id long, score long").withColumn("share", F.spark_partition_id() % SHARES)
    order = [F.desc("score"), F.asc("id")]
    for keys in (["query", "share"], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    named = docs.sparkSession.createDataFrame([(i, r["item"]) for i, r in enumerate(rows)], f"query long, item {kind}")
    return found.join(F.broadcast(named), "query").select("item", "rank", F.expr(f"nullif(id, {np.iinfo(np.int64).max})").alias("id"), "score")


def _leaders(rows: np.ndarray, best: int) -> np.ndarray:
    """The ``best`` rows (query, id, score) of each query."""
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    begins = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - begins < best]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= BLOCK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


#: The same ranking of documents for benchmark items in DuckDB's SQL.
RANKED_SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), lengths AS (
    SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths
), counts AS (
    SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term
), weights AS (
    SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w FROM counts, corpus GROUP BY term, docs
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scored AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // terms))))::BIGINT AS score
    FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 20
"""
