"""Removal of passages that repeat across or within documents.

Every window of ``width`` consecutive words gets a Rabin-Karp hash. A window is a repeat if its
words also start earlier: in a document with a smaller id, or earlier in the same document. All
words that a repeat covers go, so overlapping repeats merge into maximal intervals, and the first
occurrence of every passage stays.

How the hashes travel: documents are grouped into blocks of consecutive ids. Each block sends its
distinct hashes, sorted and packed, to the bucket of their leading bits. A bucket finds the first
block of every hash and answers all later blocks. A hash therefore travels once per block however
often it occurs, and a passage found in a third of all documents costs no more than any other.
Blocks then mark their words from the answers and from repeats inside the block.

Equality is that of 64-bit hashes. Among n windows, about n*n/2**65 pairs match by chance.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.llm.words import chunks, windows, word_hashes

#: Documents with ids in one run of this length form a block, the unit that is held in memory.
BLOCK_IDS = 1024
#: Blocks that share the documents without an id.
UNNAMED_BLOCKS = 1 << 16
#: Bytes of text whose hashes share a bucket.
BUCKET_BYTES = 12_000_000
#: Hashes a task holds before it sends them.
HELD = 4_000_000


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit hashes, all first bytes first: the leading bytes hardly change and compress well."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, id_col: str = "doc_id", text_col: str = "text", carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed``, ``kept`` and the ``carry`` columns.

    ``kept`` holds the words left, joined by one blank. Of rows with the same id one counts as the
    earlier; rows without an id come after all others. A null or empty text has no words and gives an
    empty ``kept``; a text shorter than ``width`` words loses nothing; an empty table gives an empty
    result. Other columns of ``docs`` are ignored.
    """
    docs = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.struct(F.lit(0).alias("_"), *carry).alias("rest")
    )
    unnamed = F.pmod(F.xxhash64("text"), F.lit(UNNAMED_BLOCKS)) + (1 << 54)
    docs = docs.withColumn("block", F.coalesce(F.floor(F.col("id") / BLOCK_IDS), unnamed))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // BUCKET_BYTES))
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = defaultdict(list), 0
        for batch in batches:
            for part in chunks(batch["text"]):
                words, rows = word_hashes(part)
                starts, keys = windows(words, rows, width)
                at = np.searchsorted(rows, starts, side="right") - 1
                blocks = batch["block"].slice(part.offset - batch["text"].offset, len(part)).to_numpy()[at]
                cuts = np.flatnonzero(np.diff(blocks)) + 1
                for own in np.split(np.arange(len(keys)), cuts) if len(keys) else ():
                    held[int(blocks[own[0]])].append(keys[own[0] : own[-1] + 1])
                count += len(keys)
            if count >= HELD:
                yield from packed(held)
                held, count = defaultdict(list), 0
        yield from packed(held)

    def packed(held: dict[int, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for block, parts in held.items():
            keys = np.unique(np.concatenate(parts))
            shares = np.split(keys, np.searchsorted(keys, bounds))
            full = [i for i, x in enumerate(shares) if len(x)]
            yield pa.RecordBatch.from_pydict(
                {"bucket": pa.array(full, pa.int64()), "block": pa.array([block] * len(full), pa.int64()), "keys": pa.array([pack(shares[i]) for i in full], pa.binary())}
            )

    def answer(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        blocks = table["block"].to_numpy()
        sets = [unpack(x.as_py()) for x in table["keys"]]
        keys, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        begins = np.ones(len(keys), dtype=bool)
        begins[1:] = keys[1:] != keys[:-1]
        first = blocks[owner[begins]][np.cumsum(begins) - 1]
        late = blocks[owner] > first
        keys, owner = keys[late], owner[late]
        order = np.argsort(owner, kind="stable")
        parts = np.split(keys[order], np.cumsum(np.bincount(owner, minlength=len(sets)))[:-1])
        full = [i for i, x in enumerate(parts) if len(x)]
        return pa.table(
            {"block": pa.array(blocks[full], pa.int64()), "keys": pa.array([pack(parts[i]) for i in full], pa.binary())}
        )

    answers = (
        docs.select("block", "text").mapInArrow(send, "bucket long, block long, keys binary")
        .groupBy("bucket").applyInArrow(answer, "block long, keys binary")
    )
    out = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()),
        T.StructField("kept", T.StringType()), docs.schema["rest"],
    ])

    def mark(docs: pa.Table, answers: pa.Table) -> pa.Table:
        docs = docs.sort_by("id").combine_chunks()
        text = pa.concat_arrays(docs["text"].chunks) if docs.num_rows else pa.array([], pa.string())
        parts = [word_hashes(x) for x in chunks(text)]
        words = np.concatenate([x for x, _ in parts]) if parts else np.zeros(0, np.uint64)
        counts = np.concatenate([np.diff(x) for _, x in parts]) if parts else np.zeros(0, np.int64)
        rows = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        starts, keys = windows(words, rows, width)
        repeat = np.ones(len(keys), dtype=bool)
        repeat[np.unique(keys, return_index=True)[1]] = False
        if answers.num_rows:
            repeat |= np.isin(keys, np.concatenate([unpack(x.as_py()) for x in answers["keys"]]))
        edges = np.zeros(len(words) + 1, dtype=np.int32)
        edges[starts[repeat]] += 1
        edges[starts[repeat] + width] -= 1
        keep = np.cumsum(edges[:-1]) == 0
        removed = counts - np.diff(np.concatenate([[0], np.cumsum(keep)])[rows])
        kept = []
        for i, value in enumerate(text):
            own = (value.as_py() or "").encode().split()
            kept.append(b" ".join(compress(own, keep[rows[i] : rows[i + 1]].tolist()) if removed[i] else own))
        return pa.table([docs["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), docs["rest"]], names=["id", "n_words", "n_removed", "kept", "rest"])

    marked = docs.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(mark, out)
    return marked.select(F.col("id").alias(id_col), "n_words", "n_removed", "kept", *[F.col(f"rest.{c}").alias(c) for c in carry])
