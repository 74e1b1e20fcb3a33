"""Document fingerprints by winnowing, in Spark expressions only.

A text becomes tokens, every run of ``k`` tokens a hash, and every window of ``window`` hashes gives
its smallest, the rightmost of equal ones. Two texts that share ``k + window - 1`` tokens in a row
therefore share a picked hash, and each pick keeps its position.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.columns import let
from paylake.operators.ranking import range_cuts

#: Scripts written without blanks (Thai to Khmer, Chinese, Japanese, Yi): each character is a token.
UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\uA4CF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
TOKEN = rf"[{UNSPACED}]|[^\s{UNSPACED}]+"
_PLACES = (1 << 31) - 1


def _tokens(text: Column) -> Column:
    """Words of a text without white space and, in scripts without blanks, single characters."""
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    return F.when(text.rlike(f"[{UNSPACED}]"), F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))).otherwise(words)


def picks(text: Column, k: int = 5, window: int = 8) -> Column:
    """Picked hashes of a text as an array of longs: 32 bits of hash, then the position counted backwards.

    A text of fewer than ``k`` tokens has one hash, one without tokens or null has none. ``window``
    must be a power of two.
    """

    def grams(tokens: Column) -> Column:
        gram = lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(k)])
        key = lambda i: F.shiftleft(gram(i).bitwiseAND(0xFFFFFFFF), 31).bitwiseOR(F.lit(_PLACES) - i)
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(tokens) - k, F.lit(0))), key)

    def least(keys: Column, width: int) -> Column:
        if width == window:
            return F.slice(keys, 1, F.greatest(F.size(keys) - window + 1, F.lit(1)))
        wider = F.transform(keys, lambda x, i: F.least(x, F.get(keys, i + width)))
        return let(wider, lambda found: least(found, 2 * width))

    tokens = F.transform(let(F.lower(text), _tokens), lambda t: F.xxhash64(t))
    found = let(tokens, lambda t: F.when(F.size(t) > 0, let(grams(t), lambda keys: least(keys, 1))))
    return F.coalesce(F.array_distinct(found), F.array().cast("array<long>"))


def hashes(picked: Column) -> Column:
    """Distinct hashes of picks."""
    return F.array_distinct(F.transform(picked, lambda x: F.shiftright(x, 31)))


def positions(picked: Column) -> Column:
    """``hash, position`` of each pick, in order; positions count tokens from 0."""
    return F.transform(picked, lambda x: F.struct(F.shiftright(x, 31).alias("hash"), (F.lit(_PLACES) - x.bitwiseAND(_PLACES)).alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes as a part of all hashes of two fingerprints; 1 if both are empty."""
    return let(F.size(F.array_intersect(a, b)), lambda both: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(both / (F.size(a) + F.size(b) - both)))


def with_next(docs: DataFrame, order: str, columns: tuple[str, ...], ranges: int) -> DataFrame:
    """Adds ``next``, a struct of ``columns`` of the row with the next smaller ``order``; the last gets the first's.

    Rows are cut into ranges of ``order``, each sorted in a task of its own. The first row of each
    range also visits the range before it, where it closes the gap. ``order`` must not be null.
    """
    splits = range_cuts(docs, [order], ranges)[order]
    cut = lambda df: Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(df.withColumn("_at", F.col(order).cast("double"))).drop("_at")
    heads = sorted(cut(docs.select(order)).groupBy("_range").agg(F.max(order)).collect(), reverse=True)
    visits = [(head, before[0]) for (_, head), before in zip(heads, heads[-1:] + heads)]
    visits = docs.sparkSession.createDataFrame(visits, "_head long, _visit double")
    placed = cut(docs).join(F.broadcast(visits), F.col(order) == F.col("_head"), "left")
    both = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")), F.struct(F.col("_visit").alias("range"), F.lit(True).alias("guest")))
    own = F.slice(both, 1, F.when(F.col("_visit").isNull(), 1).otherwise(2))
    placed = placed.select(*docs.columns, F.inline(own))
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("range").orderBy("guest", F.desc(order)))
    return placed.withColumn("next", following).where("not guest").drop("range", "guest")


def edited_fingerprints(docs: DataFrame, k: int = 5, window: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of edited copies, to measure how well they hold.

    An edited copy has its last third replaced by the beginning of the next document, in descending
    order of ids. Returns per document its id, ``n_chars``, ``edited``, ``picks``, ``edited_picks``,
    and the likeness of its fingerprint to the edited copy's and to the next document's. A null text
    counts as empty, and two empty fingerprints are alike. Rows with the same id follow each other in
    any order; a row without an id has an empty text as its next. An empty table gives an empty result.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    picked = docs.withColumn("picks", picks(F.col("text"), k, window))
    nothing = F.struct(F.lit("").alias("text"), F.array().cast("array<long>").alias("picks"))
    paired = with_next(picked.where("id is not null"), "id", ("text", "picks"), ranges)
    sized = paired.union(picked.where("id is null").withColumn("next", nothing)).withColumn("n_chars", F.length("text")).withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - F.col("cut")), F.substring("next.text", F.lit(1), F.col("cut")))
    both = sized.withColumn("edited", edited).withColumn("edited_picks", picks(F.col("edited"), k, window))
    like = lambda other: let(hashes(F.col("picks")), lambda a: let(hashes(F.col(other)), lambda b: likeness(a, b)))
    return both.select(
        F.col("id").alias(id_col), F.col("n_chars").cast("long").alias("n_chars"), "edited", "picks", "edited_picks",
        like("edited_picks").alias("near_edited"), like("next.picks").alias("near_next"),
    )
