"""Sketches, exact ranks, running windows and latest-record merges against brute-force versions."""

import math

import pandas as pd
from pyspark.sql import functions as F

from paylake.operators import cleaning, customers, history, ranking, sketches
from paylake.sources.tables import raw_payments


def _processed(spark, folder):
    return cleaning.process(raw_payments(spark, folder)).cache()


def test_exact_ranks_match_brute_force(spark):
    # Made-up values with ties, NULLs and one value held by a third of the rows.
    values = [None, 3.0, 3.0, 1.0, 7.5, -2.0, 3.0, 3.0, 9.0, 9.0, 0.0] + [5.0] * 6
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r.v: (r.n_below, r.n_above) for r in ranking.count_below_above(df, "v", ranges=3).collect()}
    known = [v for v in values if v is not None]
    want = {v: (sum(x < v for x in known), sum(x > v for x in known)) for v in set(known)}
    assert got == want


def test_approximate_distinct_counts_are_within_8_percent(spark, odd):
    p = _processed(spark, odd)
    exact = {r.merchant: r.c for r in p.groupBy("merchant").agg(F.count_distinct("customer_id").alias("c")).collect()}
    approx = {r.merchant: r.customers for r in sketches.approx_distinct_customers_by_merchant(p).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[m] - exact[m]) <= 0.08 * exact[m] for m in exact)
    daily = {r.event_date: r.customers for r in sketches.approx_daily_active_customers(p).collect()}
    exact_daily = {
        r.d: r.c
        for r in p.groupBy(F.to_date("timestamp").alias("d")).agg(F.count_distinct("customer_id").alias("c")).collect()
    }
    assert all(abs(daily[d] - exact_daily[d]) <= 0.08 * exact_daily[d] for d in exact_daily)


def test_quantiles_have_small_rank_error(spark, odd):
    p = _processed(spark, odd)
    q = {r.category: r for r in sketches.approx_amount_quantiles_by_category(p).collect()}
    values = p.select("category", "amount_eur").toPandas()
    for cat, group in values.groupby("category", dropna=False):
        cat = None if (isinstance(cat, float) and math.isnan(cat)) else cat
        xs = group["amount_eur"].tolist()
        n = len(xs)
        for name, prob in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(q[cat], name)
            assert v in xs
            assert sum(x < v for x in xs) <= math.ceil((prob + 0.01) * n)
            assert sum(x <= v for x in xs) >= math.floor((prob - 0.01) * n)


def test_heavy_hitters(spark, odd):
    p = _processed(spark, odd)
    n = p.count()
    counts = {r.customer_id: r["count"] for r in p.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.est_transactions for r in sketches.approx_heavy_hitter_customers(p).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_running_spend_matches_pandas(spark, odd):
    p = _processed(spark, odd)
    got = customers.running_spend(p).toPandas()
    frame = p.select("transaction_id", "customer_id", "timestamp", "amount_eur").toPandas()
    frame["cents"] = (frame["amount_eur"] * 100).round().astype("int64")
    frame["cust"] = frame["customer_id"].fillna("\x00null")
    frame["ts"] = frame["timestamp"].fillna(pd.Timestamp.min)
    totals = frame.groupby(["cust", "ts"]).agg(c=("cents", "sum"), k=("cents", "size")).groupby(level=0).cumsum()
    frame = frame.join(totals, on=["cust", "ts"])
    want = sorted(zip(frame["transaction_id"], frame["c"], frame["k"]), key=repr)
    mine = sorted(
        zip(got["transaction_id"], (got["running_spend_eur"] * 100).round().astype("int64"), got["txn_number"]),
        key=repr,
    )
    assert mine == want


def test_running_spend_spreads_a_hot_customer(spark):
    import datetime as dt

    from paylake.schema import PROCESSED_SCHEMA

    # Made-up payments for the test: one customer holds most rows, all inside
    # one hour, with repeated instants and NULL times; a NULL customer too.
    base = dt.datetime(2025, 3, 30, 2, 0)
    rows = []
    for i in range(400):
        ts = None if i % 97 == 0 else base + dt.timedelta(seconds=i // 3)
        rows.append((f"H{i:04d}", "HOT", ts, 1.0 + i % 5))
    for i in range(40):
        rows.append((f"C{i:04d}", None if i % 7 == 0 else f"C{i % 6}", base + dt.timedelta(minutes=i), 2.5))
    full = [
        (t, c, ts, "M", a, "EUR", "Cash", "Germany", "Mobile", "Food", a, None, None, False, False, True)
        for t, c, ts, a in rows
    ]
    processed = spark.createDataFrame(full, PROCESSED_SCHEMA)
    got = {r.transaction_id: (r.txn_number, round(r.running_spend_eur, 2)) for r in customers.running_spend(processed).collect()}
    want = {}
    for t, c, ts, a in rows:
        mine = [(ts2, a2) for t2, c2, ts2, a2 in rows if c2 == c]
        before = [a2 for ts2, a2 in mine if ts2 is None or (ts is not None and ts2 <= ts)]
        want[t] = (len(before), round(sum(before), 2))
    assert got == want
    # With enough data per task the range cut splits the hot customer's instants
    # (here forced with four ranges, as adaptive execution would merge tiny ones).
    ranged = processed.groupBy("customer_id", "timestamp").count().repartitionByRange(
        4, F.col("customer_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first()
    )
    hot_ranges = ranged.where(F.col("customer_id") == "HOT").select(F.spark_partition_id()).distinct().count()
    assert hot_ranges > 1


def test_history_is_the_same_for_busy_customers(spark, odd):
    processed = _processed(spark, odd)
    rows = lambda busy: sorted(map(tuple, history.payment_history_features(processed, busy=busy).collect()), key=repr)
    assert rows(0) == rows(4) == rows(10**9)
