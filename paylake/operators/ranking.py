"""Exact ranks over many rows without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sorts every row in one task.
Here the distinct values are first counted (map-side combine folds repeated
values, so one value held by a third of all rows becomes one row), then cut
into ranges by sampled quantile boundaries. Each range is ranked in its own
task and shifted by the number of values in earlier ranges, which a tiny
per-range table (at most ``ranges`` rows) supplies. The result is joined back
on the value; a very common value is one small row on the value side, and
adaptive execution splits the skewed side of that join.
"""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.sources.storage import materialize


#: Rows that one task ranks, and the most ranges that cuts are sampled for.
ROWS_PER_RANGE = 1_000_000
MOST_RANGES = 10_000


def ranges_for(rows: int) -> int:
    """Ranges that leave about ``ROWS_PER_RANGE`` rows to each task, 64 at least."""
    return min(MOST_RANGES, max(64, rows // ROWS_PER_RANGE))


def range_cuts(df: DataFrame, columns, ranges: int = 64) -> dict:
    """Sampled boundaries cutting each numeric column into about ``ranges`` equal-count ranges.

    One pass computes the cuts of all columns; the result holds at most
    ``ranges + 1`` numbers per column.
    """
    columns = list(columns)
    probs = [i / ranges for i in range(1, ranges)]
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    found = cast.approxQuantile(columns, probs, min(0.001, 1 / (8 * ranges))) if ranges > 1 else [[] for _ in columns]
    out = {}
    for c, cuts in zip(columns, found):
        inner = sorted({float(x) for x in cuts if x is not None and x == x and abs(x) != float("inf")})
        # Bucketizer needs at least two ranges; one placeholder cut is enough when
        # the values are all NULL or all equal.
        out[c] = [float("-inf"), *(inner or [0.0]), float("inf")]
    return out


def count_below_above(df: DataFrame, column: str, ranges: int = 64, splits: list | None = None) -> DataFrame:
    """Per distinct non-NULL value of a numeric ``column``: rows with a smaller and with a larger value.

    Returns ``column, n_below, n_above`` with one row per distinct value.
    ``splits`` (from :func:`range_cuts`) saves the sampling pass.
    """
    counted = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_v", F.col(column).cast("double"))
    if splits is None:
        splits = range_cuts(df.where(F.col(column).isNotNull()), [column], ranges)[column]
    bucketed = Bucketizer(splits=splits, inputCol="_v", outputCol="_range", handleInvalid="keep").transform(counted)
    per_range = bucketed.groupBy("_range").agg(F.sum("_n").alias("_range_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        "_range",
        F.coalesce(F.sum("_range_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_range_n").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), "_range").select(
        F.col(column),
        (F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias("n_below"),
        F.col("_n"),
        F.col("_total"),
    )
    return ranked.select(
        column, "n_below", (F.col("_total") - F.col("n_below") - F.col("_n")).alias("n_above")
    )


def number_rows(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Append 1..n in the given order without sorting all rows in one task.

    Rows are split into sorted ranges, numbered within their range and shifted by the size of the
    earlier ranges (one small row per range). The ranges are stored, so that every later read sees
    the same ones.
    """
    ranged = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    shifts = sizes.select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    numbered = ranged.withColumn(name, place).join(F.broadcast(shifts), "_range")
    return numbered.withColumn(name, F.col("_before") + F.col(name)).select(*df.columns, name)
