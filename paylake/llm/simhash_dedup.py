"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint holds 64 majority votes over the hashes of a document's word shingles. Documents link
if their fingerprints differ in at most ``max_bits`` bits; a group is everything that links reach.

The exact pair search works on distinct fingerprints, so copies cost nothing. If two fingerprints
differ in 3 bits, one of their halves differs in 1 bit at most. Each half therefore has its own
vantage-point tree with that small radius. A level of the tree compares the Hamming distance to a
vantage point with the median distance, counted over all fingerprints. By the triangle inequality a
fingerprint needs the other side only if its distance lies within the radius of that median. It is
stored in the one leaf it belongs to and asks every leaf that its radius overlaps. The whole
fingerprints then decide. Leaves return a spanning forest of their links, never all pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.graphs import components
from paylake.llm.words import mix
from paylake.sources.storage import materialize

#: Fingerprints stored in a leaf, on average; a leaf that holds far more is searched in slices.
LEAF = 2048
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: bit i is set if more than half of its shingles' hashes have bit i set.

    Shingles are ``shingle`` consecutive words, A-Z lower-cased, joined by blanks, repeats included;
    a shorter text is one shingle. Null and white space give 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    firsts, lasts = [0, *ends[: n - 1].tolist()], (ends[min(shingle, len(words)) - 1 :] - 1).tolist()
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(firsts, lasts)), np.uint64, n)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        votes += np.unpackbits(hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fp`` per document; the fingerprint's 64 bits are stored as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found.view(np.int64))], names=["id", "fp"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, fp long")


def forest(asked: np.ndarray, stored: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect whatever lies within ``max_bits`` of each other, without closing circles."""
    points, at = np.unique(np.concatenate([asked, stored]), return_inverse=True)
    rows, columns = at[: len(asked)], at[len(asked) :]
    root = np.arange(len(points))
    step = max(1, (1 << 21) // max(1, len(stored)))
    for k in range(0, len(asked), step):
        near = np.bitwise_count(asked[k : k + step, None] ^ stored[None, :]) <= max_bits
        i, j = np.divmod(np.flatnonzero(near), len(stored))
        a, b = root[rows[k + i]], root[columns[j]]
        pairs = np.unique(a[a != b] * len(points) + b[a != b])
        for a, b in zip(*(x.tolist() for x in np.divmod(pairs, len(points)))):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while pairs.size and (root[root] != root).any():
            root = root[root]
    linked = np.flatnonzero(root != np.arange(len(points)))
    return points[linked], points[root[linked]]


def near_links(distinct: DataFrame, max_bits: int = 3, leaf: int = LEAF) -> DataFrame:
    """Links ``a, b`` that join every two fingerprints of ``distinct`` (``fp``) within ``max_bits`` bits.

    Chains of the links returned connect exactly the fingerprints that chains of close pairs connect.
    """
    count = distinct.count()
    levels = max(0, math.ceil(math.log2(max(1, count) / leaf)))
    radius = max_bits // 2
    points = mix(np.arange(1, 2 * levels + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, levels)
    halves = [F.col("fp").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fp", 32)]
    distances = [[F.bit_count(half.bitwiseXOR(F.lit(int(v)))) for v in row] for half, row in zip(halves, points)]
    medians = np.zeros((2, levels), np.int64)
    if levels:
        flat = F.posexplode(F.array(*distances[0], *distances[1]))
        counts = np.zeros((2 * levels, 33), np.int64)
        for level, distance, n in distinct.select(flat).groupBy("pos", "col").count().collect():
            counts[level, distance] = n
        medians = np.argmax(np.cumsum(counts, axis=1) * 2 >= count, axis=1).reshape(2, levels)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint64)
            for k in range(0, len(fps), 1 << 13):
                for tree, shift in enumerate((0, 32)):
                    own = fps[k : k + (1 << 13)]
                    half, leaves, home = (own >> np.uint64(shift)).astype(np.uint32), np.zeros(len(own), np.int64), np.ones(len(own), bool)
                    for v, median in zip(points[tree], medians[tree]):
                        d = np.bitwise_count(half ^ v).astype(np.int64)
                        near, far = d <= median + radius, d > median - radius
                        home = np.concatenate([(home & (d <= median))[near], (home & (d > median))[far]])
                        leaves = np.concatenate([2 * leaves[near], 2 * leaves[far] + 1])
                        own, half = np.concatenate([own[near], own[far]]), np.concatenate([half[near], half[far]])
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([tree] * len(own), pa.int64()), "leaf": pa.array(leaves), "fp": pa.array(own.view(np.int64)), "home": pa.array(home)})

    def search(table: pa.Table) -> pa.Table:
        fps, home = table["fp"].to_numpy().view(np.uint64), table["home"].to_numpy()
        a, b = forest(fps, fps[home], max_bits)
        return pa.table({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    visits = distinct.select("fp").mapInArrow(visit, "tree long, leaf long, fp long, home boolean")
    slices = visits.where("home").groupBy("tree", "leaf").agg(F.ceil(F.count(F.lit(1)) / (8 * leaf)).alias("slices"))
    dealt = visits.join(slices, ["tree", "leaf"]).withColumn("slice", F.explode(F.sequence(F.lit(1), "slices")))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")) + 1 == F.col("slice")
    dealt = dealt.select("tree", "leaf", "slice", "fp", (F.col("home") & own).alias("home"))
    return dealt.groupBy("tree", "leaf", "slice").applyInArrow(search, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fp`` and ``component_id``, the smallest id its links reach.

    Null and blank texts have fingerprint 0 and link like any other. A document without links is its
    own component. Repeated ids keep a row each; an empty table gives an empty result. Other columns
    of ``docs`` are ignored.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col))
    distinct = materialize(prints.groupBy("fp").agg(F.min("id").alias("least")))
    groups = components(near_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(groups, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(F.col("id").alias(id_col), "fp", "component_id")
