"""Benchmark items inside documents, whole or edited.

A document holds an item if a stretch of its words repeats most of the item in order (longest common
subsequence) and has the item's answer, its rarest words. Rare words are also how items are looked up:
only where enough of an item's answer stands close together are the words compared. That loses
nothing, whatever stands around an item and however many items there are. An item of few words says too
little for that; it is found where all its words follow each other.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.words import chunks, windows, word_hashes

#: Slots that count the corpus's words; words that share a slot share a weight.
SLOTS = 1 << 16
#: An item of n words is looked for in stretches of 2 n + SLACK words, which begin up to STEP words apart.
SLACK, STEP = 24, 8
#: Benchmark text that is sent to the executors at once; a larger benchmark takes several passes.
INDEX_BYTES = 8_000_000
#: Items of fewer words are only found word for word.
SHORTEST = 8
#: Scripts that set no blanks between words; each of their characters counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-cased words of letters and digits, and each row's first word."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}\p{M}]+", " ")
    if pc.any(pc.match_substring_regex(plain, UNSPACED)).as_py():
        plain = pc.replace_substring_regex(plain, f"({UNSPACED})", r" \1 ")
    return word_hashes(plain)


def _slot(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def word_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often the words of each slot occur in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in chunks(batch["text"]):
                total += np.bincount(_slot(words_of(part)[0]), minlength=SLOTS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(full), "n": pa.array(total[full])})

    counts = np.zeros(SLOTS, np.int64)
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    for r in rows.collect():
        counts[r["slot"]] = r["n"]
    return counts


def _rarest(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest quarter of the distinct words."""
    distinct = np.unique(words)
    return distinct[np.argsort(counts[_slot(distinct)], kind="stable")[: -(-len(distinct) // 4)]]


@dataclass(frozen=True)
class Index:
    """Benchmark items by the words of their answers: ``owners[first[i]:first[i + 1]]`` have ``keys[i]``.

    ``short`` has, for each length of the short items, the hashes of their whole word sequences and their ids.
    """

    ids: list[int]
    words: list[np.ndarray]
    answers: list[np.ndarray]
    keys: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    short: dict[int, tuple[np.ndarray, list[int]]]

    @classmethod
    def build(cls, items: DataFrame, counts: np.ndarray) -> "Index | None":
        rows = [r for r in items.collect() if r["text"]]
        words, starts = words_of(pa.array([r["text"] for r in rows], pa.string()))
        every_item = [(r["id"], words[a:b]) for r, a, b in zip(rows, starts, starts[1:]) if b > a]
        own, short = [x for x in every_item if len(x[1]) >= SHORTEST], {}
        for size in {len(w) for _, w in every_item if len(w) < SHORTEST}:
            few = [x for x in every_item if len(x[1]) == size]
            hashes = windows(np.concatenate([w for _, w in few]), np.arange(len(few) + 1) * size, size)[1]
            order = np.argsort(hashes, kind="stable")
            short[size] = hashes[order], [few[i][0] for i in order.tolist()]
        if not every_item:
            return None
        answers = [_rarest(w, counts) for _, w in own]
        every = np.concatenate([np.zeros(0, np.uint64), *answers])
        order = np.argsort(every, kind="stable")
        keys, first = np.unique(every[order], return_index=True)
        owners = np.repeat(np.arange(len(own)), [len(a) for a in answers])[order]
        return cls([i for i, _ in own], [w for _, w in own], answers, keys, np.append(first, len(every)), owners, short)

    def whole(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Row, item id and word at which a short item first stands in a row word for word."""
        for size, (hashes, ids) in self.short.items():
            at, keys = windows(words, rows, size)
            near = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            hit = hashes[near] == keys
            at, keys = at[hit], keys[hit]
            row = np.searchsorted(rows, at, side="right") - 1
            _, first = np.unique(np.stack([row.astype(np.uint64), keys]), axis=1, return_index=True)
            for i in first.tolist():
                for item in range(np.searchsorted(hashes, keys[i]), np.searchsorted(hashes, keys[i], side="right")):
                    yield int(row[i]), ids[item], int(at[i] - rows[row[i]])

    def search(self, words: np.ndarray, rows: np.ndarray, answer: float) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, and first and last word at which a stretch with enough of the item's answer can begin."""
        if not self.ids:
            return
        at = np.minimum(np.searchsorted(self.keys, words), len(self.keys) - 1)
        place = np.flatnonzero(self.keys[at] == words)
        begin, end = self.first[at[place]], self.first[at[place] + 1]
        many = end - begin
        item = self.owners[np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())]
        order = np.argsort(item, kind="stable")
        item, place = item[order], np.repeat(place, many)[order]
        row = np.searchsorted(rows, place, side="right") - 1

        needed = np.array([max(1, math.ceil(answer * len(a) - 1e-9)) for a in self.answers])
        width = np.array([2 * len(w) + SLACK for w in self.words])
        i = np.arange(len(item))
        i = i[i + needed[item] <= len(item)]
        j = i + needed[item[i]] - 1
        close = (item[i] == item[j]) & (row[i] == row[j]) & (place[j] - place[i] < width[item[i]])
        i, j = i[close], j[close]
        item, row, last = item[i], row[i], place[i]
        start = np.maximum(place[j] - width[item] + 1, rows[row])
        new = np.ones(len(i) + 1, bool)
        new[1:-1] = (item[1:] != item[:-1]) | (row[1:] != row[:-1]) | (start[1:] > last[:-1])
        yield from zip(*(x.tolist() for x in (row[new[:-1]], item[new[:-1]], start[new[:-1]], last[new[1:]])))

    def confirm(self, item: int, near: np.ndarray, answer: float) -> float:
        """Share of the item's words in its longest common subsequence with ``near``; 0 without its answer."""
        own = self.words[item]
        return common(own.tolist(), near.tolist()) / len(own) if np.isin(self.answers[item], near).mean() >= answer else 0.0

    def best(self, item: int, near: np.ndarray, starts: int, shared: float, answer: float) -> tuple[float, int]:
        """The largest share in a stretch that begins in the first ``starts`` words, and where the copy begins."""
        most, share, at = self.confirm(item, near, answer), 0.0, 0
        if most < shared:
            return 0.0, 0
        width = 2 * len(self.words[item]) + SLACK + STEP
        for i in range(0, starts, STEP):
            found = self.confirm(item, near[i : i + width], answer)
            if found > share:
                share, at = found, i
            if share == most:
                break
        own, stretch = self.words[item].tolist(), near[at : at + width].tolist()
        length = common(own, stretch)
        return share, at + bisect_left(range(len(stretch)), True, key=lambda i: common(own, stretch[i + 1 :]) < length)


def common(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one bit for each element of ``a``."""
    places: dict = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, shared: float = 0.6, answer: float = 0.5,
    id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: ids, ``shared`` and ``at``, the word at which it begins.

    ``shared`` is the part of the item's words that the document repeats in order; ``answer``, above 0, is
    the part of its rarest words that must be there. Items of fewer than eight words must be there word
    for word, so an item of one word is in every document with that word. In scripts without blanks, such as Chinese,
    Japanese and Thai, each character counts as a word. Null and empty texts give no
    row, nor does an empty table on either side. Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // INDEX_BYTES)
    counts = word_counts(docs) if passes else None
    schema = "id long, item long, shared double, at long"
    found = docs.sparkSession.createDataFrame([], schema)
    for i in range(passes):
        index = Index.build(items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == i), counts)
        if index:
            found = found.union(docs.mapInArrow(_searcher(index, shared, answer), schema))
    best = found.groupBy("id", "item").agg(F.max(F.struct("shared", (-F.col("at")).alias("at"))).alias("best"))
    return best.select(F.col("id").alias(id_col), F.col("item").alias(item_col), "best.shared", (-F.col("best.at")).alias("at"))


def _searcher(index: Index, shared: float, answer: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out, done = batch["id"].to_pylist(), [], 0
            for part in chunks(batch["text"]):
                words, rows = words_of(part)
                out += [(ids[done + row], item, 1.0, at) for row, item, at in index.whole(words, rows)]
                for row, item, start, last in index.search(words, rows, answer):
                    stop = min(rows[row + 1], last + 2 * len(index.words[item]) + SLACK + STEP)
                    share, at = index.best(item, words[start:stop], last - start + 1, shared, answer)
                    if share >= shared:
                        out.append((ids[done + row], index.ids[item], share, start + at - int(rows[row])))
                done += len(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                names=["id", "item", "shared", "at"],
            )

    return run
