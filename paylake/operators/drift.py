"""Deliveries whose amounts or codes have shifted against all earlier ones.

Each file is reduced to counts of its codes and a quantile sketch of its amounts. Running sums and
merges of those, in order of arrival, describe everything that came before a file, so raw rows are read
once, however many files there are. A file has drifted in a column if a share of its rows differs from
the earlier share by more than chance and a small tolerance explain.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.sources.storage import materialize

CODES = ("merchant", "currency", "payment_method", "country", "device", "category")
#: Shifts in a share that are accepted whatever the number of rows, and how many standard errors beyond them.
TOLERANCE, ERRORS = 0.02, 5.0
#: A code that a file lacks can only count if it had at least this share of the earlier rows.
COMMON = 0.01
#: Accuracy of the sketches, and points at which they are compared; together they err by well under 0.01.
SKETCH, POINTS = 1500, 1000
_DAY = 86_400_000_000


def limit(p, q, n, m, root=F.sqrt):
    """Largest difference between shares ``p`` of n rows and ``q`` of m rows that chance and tolerance explain."""
    r = 1 / n + 1 / m
    s = (p * n + q * m) / (n + m)
    return TOLERANCE + ERRORS * root(s * (1 - s) * r) + ERRORS * r


def delivered_files(raw: DataFrame) -> DataFrame:
    """One row per file: ``arrival`` in microseconds, rows ``n``, finite amounts with their sketch, and the same of all earlier files.

    Files that arrive at the same instant are not earlier than each other. Sums run within each day of
    arrival, and over the days before it, so no task sorts all files.
    """
    amount = F.when(~F.isnan("amount") & (F.col("amount") < float("inf")), F.greatest("amount", F.lit(-1.7e308)))
    files = raw.groupBy("source_file").agg(
        F.unix_micros(F.min("ingested_at")).alias("arrival"), F.count(F.lit(1)).alias("n"), F.count(amount).alias("finite"),
        F.kll_sketch_agg_double(amount, F.lit(SKETCH)).alias("sketch"),
    )
    files = materialize(files.withColumn("day", F.floor(F.col("arrival") / _DAY)))
    sums = {"n": F.sum("n"), "finite": F.sum("finite"), "sketch": F.kll_merge_agg_double("sketch", F.lit(SKETCH))}
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("day").agg(*[s.alias(c) for c, s in sums.items()])
    days = days.select("day", *[s.over(before).alias(f"{c}_days") for c, s in sums.items()])
    within = Window.partitionBy("day").orderBy("arrival").rangeBetween(Window.unboundedPreceding, -1)
    files = files.select("*", *[s.over(within).alias(f"{c}_within") for c, s in sums.items()]).join(F.broadcast(days), "day")
    count = lambda c: F.coalesce(f"{c}_days", F.lit(0)) + F.coalesce(f"{c}_within", F.lit(0))
    return files.select(
        "source_file", "arrival", "n", "finite", "sketch", count("n").alias("m"), count("finite").alias("finite_before"),
        F.kll_sketch_merge_double("sketch_days", "sketch_within").alias("sketch_before"),
    )


def code_drift(raw: DataFrame, files: DataFrame) -> DataFrame:
    """``source_file, column_name, distance, drifted`` for every column of codes; null is a code like any other."""
    codes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.concat(F.lit("="), F.col(c)).alias("code")) for c in CODES])
    cells = raw.select("source_file", F.explode(codes).alias("c")).groupBy("source_file", "c.column_name", F.coalesce("c.code", F.lit("-")).alias("code"))
    sizes = files.select("source_file", "arrival", "n", "m")
    cells = materialize(cells.agg(F.count(F.lit(1)).alias("k")).join(sizes, "source_file"))
    order = Window.partitionBy("column_name", "code").orderBy("arrival")
    upto, earlier = order.rangeBetween(Window.unboundedPreceding, 0), order.rangeBetween(Window.unboundedPreceding, -1)

    # Codes that were ever common; at any time that holds for 100 a column at most, so there are few in all.
    instants = sizes.groupBy("arrival").agg((F.sum("n") + F.max("m")).alias("rows"))
    held = cells.select("column_name", "code", "arrival", F.sum("k").over(upto).alias("held"))
    common = held.join(instants, "arrival").where(F.col("held") >= COMMON * F.col("rows")).select("column_name", "code").distinct()
    common = common.groupBy("column_name").agg(F.collect_list("code").alias("codes"))
    lacking = sizes.withColumn("column_name", F.explode(F.array(*map(F.lit, CODES)))).join(common, "column_name")
    lacking = lacking.select("source_file", "column_name", F.explode("codes").alias("code"), F.lit(0).cast("long").alias("k"), "arrival", "n", "m")
    every = cells.select(lacking.columns).union(lacking).groupBy("source_file", "column_name", "code", "arrival", "n", "m").agg(F.sum("k").alias("k"))

    shares = every.withColumn("before", F.coalesce(F.sum("k").over(earlier), F.lit(0))).where("m > 0")
    p, q = F.col("k") / F.col("n"), F.col("before") / F.col("m")
    return shares.groupBy("source_file", "column_name").agg(
        F.max(F.abs(p - q)).alias("distance"), F.max(F.abs(p - q) > limit(p, q, F.col("n"), F.col("m"))).alias("drifted")
    )


def furthest(own: np.ndarray, before: np.ndarray, n: int, m: int, finite: int, finite_before: int) -> tuple[float, bool]:
    """Largest distance between two distributions, given by equally likely values each, and whether it is beyond the limit anywhere."""
    x = np.concatenate([own, before])
    p = np.searchsorted(own, x, side="right") / max(1, len(own)) * finite / n
    q = np.searchsorted(before, x, side="right") / max(1, len(before)) * finite_before / m
    gaps = np.abs(p - q)
    return float(gaps.max(initial=0)), bool((gaps > limit(p, q, n, m, np.sqrt)).any())


def amount_drift(files: DataFrame) -> DataFrame:
    """``source_file, distance, drifted`` for amounts: shares of rows with amounts up to any value."""
    ranks = F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)])
    values = lambda sketch, size: F.when(F.col(size) > 0, F.kll_sketch_get_quantile_double(sketch, ranks)).otherwise(F.array().cast("array<double>"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [furthest(np.asarray(r.own), np.asarray(r.before), r.n, r.m, r.finite, r.finite_before) for r in rows.itertuples()]
            yield pd.DataFrame({"source_file": rows["source_file"], "distance": [f[0] for f in found], "drifted": [f[1] for f in found]})

    known = files.where("m > 0").select(
        "source_file", "n", "m", "finite", "finite_before", values("sketch", "finite").alias("own"), values("sketch_before", "finite_before").alias("before")
    )
    return known.mapInPandas(compare, "source_file string, distance double, drifted boolean")


def delivery_drift(raw: DataFrame) -> DataFrame:
    """One row per file and column of codes or amounts: its rows, its ``distance`` from all earlier files, and whether it has ``drifted``.

    The distance is the largest difference in any share of rows. It is null, and nothing has drifted,
    where no earlier file exists.
    """
    files = materialize(delivered_files(raw))
    found = code_drift(raw, files).unionByName(amount_drift(files).withColumn("column_name", F.lit("amount")))
    every = files.select("source_file", F.col("n").alias("raw_rows"), F.explode(F.array(*map(F.lit, (*CODES, "amount")))).alias("column_name"))
    return every.join(found, ["source_file", "column_name"], "left").select(
        "source_file", "column_name", "raw_rows", "distance", F.coalesce("drifted", F.lit(False)).alias("drifted")
    )
