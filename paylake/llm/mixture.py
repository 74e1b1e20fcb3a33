"""Mixing sources to target weights by pivotal dependent rounding.

A source's target divided by its size says how often each of its documents should appear. The whole
part is taken as it is; the fraction becomes a probability. Two documents with fractions then meet:
one gives words to the other at random until one of them is taken whole or not at all. The draw
keeps both expectations, and the words given equal the words received, so the source's total never
moves. At most one document of a source is left with a fraction. It contributes that share of its
words, and the source meets its target to the word.

The meetings form a reduction tree. Sources are dealt out into groups of bounded size, each group
leaves one fraction, and the fractions of a source meet on the next level.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.llm.words import WORD
from paylake.sources.storage import materialize

#: Documents that meet in one group of the tree, about.
GROUP = 4096


def pivot(sizes: list[int], shares: list[float], draws: list[float]) -> list[float]:
    """Shares after all documents have met in turn; all are 0 or 1 but for one at most."""
    shares, open_ = list(shares), None
    for j in range(len(sizes)):
        if not 0 < shares[j] < 1:
            continue
        if open_ is None:
            open_ = j
            continue
        i = open_
        missing, own = (1 - shares[i]) * sizes[i], shares[i] * sizes[i]
        room, other = (1 - shares[j]) * sizes[j], shares[j] * sizes[j]
        gain, loss = min(missing, other), min(own, room)
        if draws[j] * (gain + loss) < loss:
            shares[i] = 1.0 if missing <= other else shares[i] + gain / sizes[i]
            shares[j] = 0.0 if other <= missing else shares[j] - gain / sizes[j]
        else:
            shares[i] = 0.0 if own <= room else shares[i] - loss / sizes[i]
            shares[j] = 1.0 if room <= own else shares[j] + loss / sizes[j]
        open_ = next((k for k in (i, j) if 0 < shares[k] < 1), None)
    return shares


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, carry ``weights`` in turn and share ``share`` times all
    words. No target passes ``most`` times its source; what is over goes to the others by weight.
    """
    ordered = materialize(sources.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()))
    part, row = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    place, before = row, 0
    for found in sorted(ordered.groupBy(part.alias("part")).count().collect()):
        place = F.when(part == found["part"], row + before).otherwise(place)
        before += found["count"]
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = materialize(ordered.select("source", "source_size", F.get(cycle, (place % len(weights)).cast("int")).alias("weight")))
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        capped = F.col("source_size") * most <= F.col("weight") * level
        n, words, rest = weighted.agg(
            F.count_if(capped), F.sum(F.when(capped, F.col("source_size") * most)), F.sum(F.when(~capped, F.col("weight")))
        ).first()
        if n == full or not rest:
            break
        level, full = (total - (words or 0)) / rest, n
    target = F.least(F.col("source_size") * float(most), F.col("weight") * level)
    return weighted.select("source", "source_size", target.alias("target"))


def numbered(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` with ``copy``, which numbers equal rows from 0.

    Equal rows are counted and dealt out again in blocks, so that no task holds all rows of one id.
    """
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    single = counted.where("n = 1").select(*columns, F.lit(0).cast("long").alias("copy"))
    many = counted.where("n > 1").withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(block).cast("long"))))
    dealt = many.repartition(*columns, "first")
    return single.union(dealt.select(*columns, F.explode(F.sequence("first", F.least("n", F.col("first") + block) - 1)).alias("copy")))


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2, seed: int = 7,
    group: int = GROUP, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``, the source's ``target``, and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats included. It is a
    multiple of ``size`` for all documents but one per source. Draws depend on ids, texts and ``seed`` only,
    so reruns agree. Null and empty texts have size 0 and are never taken; null is a source of its
    own; an empty table gives an empty result. Repeated rows and rows without an id are documents of
    their own. Other columns are ignored.
    """
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).alias("source"), words.alias("size"), F.xxhash64(text_col).alias("content")
    )
    sized = materialize(numbered(sized, group).withColumn("key", F.xxhash64("id", "content", "copy")).drop("content", "copy"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    targets = targets.withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "key", "source", "size", "source_size", "target", F.floor(rate).alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(0.0).alias("share"),
    )
    columns = rated.columns

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("draw", "ascending"), ("key", "ascending"), ("size", "ascending")])
        shares = pivot(*(table[c].to_pylist() for c in ("size", "share", "draw")))
        return table.select(columns[:-1]).append_column("share", pa.array(shares, pa.float64()))

    waiting = rated.where("share > 0")
    most_docs = sources.agg(F.max("n")).first()[0] or 0
    settled, groups, level = rated.where("share = 0"), math.ceil(most_docs / group), 0
    while True:
        draw = F.pmod(F.xxhash64("key", F.lit(seed + level)), F.lit(1 << 40)) / (1 << 40)
        dealt = waiting.withColumn("draw", draw).withColumn("group", F.pmod(F.xxhash64(F.lit(seed + level), "key"), F.lit(max(1, groups))))
        met = materialize(dealt.groupBy("source", "group").applyInArrow(meet, rated.schema))
        if groups <= 1:
            break
        settled = settled.union(met.where("share in (0, 1)"))
        waiting, groups, level = met.where("share not in (0, 1)"), math.ceil(groups / group), level + 1
    taken = F.col("size") * F.col("whole") + F.round(F.col("size") * F.col("share"))
    return settled.union(met).select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("long").alias("taken"))
