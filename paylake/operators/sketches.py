"""Approximate aggregates in bounded memory per group.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
small groups stay in an exact-ish list mode and large ones in at most
``2^lgK`` registers, so memory per group is bounded (16 KB at lgK 14) and the
relative standard error is about 0.8%. Quantiles use Spark's mergeable
quantile summaries (``percentile_approx``). Both merge map-side, so a group
holding a large share of rows costs no more memory than a small one. Heavy hitters use the
frequent-items summary (at most ``1 / support`` counters per partition) to
find candidates, then count only those candidates exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.calendar import event_date
from paylake.sources.storage import materialize

# Size of the distinct-count sketches: 2^14 registers, about 0.8% relative error.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by(df: DataFrame, key) -> DataFrame:
    """Estimated distinct non-NULL customers per key."""
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_LG_K)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("long").alias("customers"))


def approx_distinct_customers_by_merchant(processed: DataFrame) -> DataFrame:
    """Estimated distinct customers per merchant."""
    return approx_distinct_customers_by(processed, "merchant")


def approx_daily_active_customers(processed: DataFrame) -> DataFrame:
    """Estimated distinct paying customers per calendar day (NULL day for rows without a time)."""
    dated = processed.withColumn("event_date", event_date(F.col("timestamp")))
    return approx_distinct_customers_by(dated, "event_date")


def approx_quantiles(df: DataFrame, key: str, column: str, probs: dict) -> DataFrame:
    """Approximate quantiles of ``column`` per key; ``probs`` maps output names to fractions."""
    names = list(probs)
    q = F.percentile_approx(column, [float(probs[n]) for n in names], QUANTILE_ACCURACY)
    return df.groupBy(key).agg(q.alias("_q")).select(key, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_amount_quantiles_by_category(processed: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of euro amounts per category."""
    return approx_quantiles(processed, "category", "amount_eur", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_median_amount_by_country(processed: DataFrame) -> DataFrame:
    """Approximate median euro amount per payer country."""
    return approx_quantiles(processed, "country", "amount_eur", {"median_eur": 0.5})


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values of ``column`` (NULL counts as a value) holding at least ``share`` of all rows.

    Frequent-items summaries propose every value above a slightly lower support
    (no false negatives, possibly false positives, at most ``1 / support``
    values); those candidates are then counted exactly in one filtered
    aggregation, so the reported counts are exact.
    """
    # The key column is read three times (count, frequent items, exact counts);
    # storing it once spares recomputing the input's upstream shuffles.
    keyed = materialize(df.select(F.col(column).alias("_k")))
    total = keyed.count()
    support = share * 0.9
    if support < 1e-4:  # the summaries can't tell shares this small apart, so every value is counted
        counted = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("est_transactions"))
        return counted.where(F.col("est_transactions") >= F.lit(share * total)).withColumnRenamed("_k", column)
    found = keyed.stat.freqItems(["_k"], support).first()
    candidates = [v for v in (found[0] if found else []) if v is not None]
    cond = F.col("_k").isNull()
    if candidates:
        cond = cond | F.col("_k").isin(*candidates)
    return (
        keyed.where(cond)
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("est_transactions"))
        .where(F.col("est_transactions") >= F.lit(share * total))
        .select(F.col("_k").alias(column), "est_transactions")
    )


def approx_heavy_hitter_customers(processed: DataFrame, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all processed payments."""
    return heavy_hitters(processed, "customer_id", share)
