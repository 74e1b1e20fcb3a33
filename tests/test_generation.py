"""Synthetic rows and defect injection: determinism, domains and injected shares."""

import math

from pyspark.sql import functions as F

from paylake.operators import cleaning, defects, synthetic
from paylake.plans.generate import generate
from paylake.sources.tables import raw_payments


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_same_seed_same_rows_at_any_partitioning(spark):
    a = synthetic.synthesize(spark, 500, seed=7, partitions=1)
    b = synthetic.synthesize(spark, 500, seed=7, partitions=5)
    assert _sorted(a) == _sorted(b)
    assert _sorted(a) != _sorted(synthetic.synthesize(spark, 500, seed=8))


def test_domains_and_unique_ids(spark):
    df = synthetic.synthesize(spark, 2000, seed=1)
    stats = df.agg(
        F.count_distinct("transaction_id").alias("ids"),
        F.min("amount").alias("lo"),
        F.max("amount").alias("hi"),
        F.min("timestamp").alias("t0"),
        F.max("timestamp").alias("t1"),
        F.min("customer_id").alias("c0"),
        F.max("customer_id").alias("c1"),
    ).first()
    assert stats.ids == 2000 and 5.0 <= stats.lo and stats.hi <= 5000.0
    assert stats.t0.year == 2025 and stats.t1.year == 2025
    assert "CUST1000" <= stats.c0 and stats.c1 <= "CUST9999"
    assert df.where(F.col("transaction_id") == "TXN000001").count() == 1
    assert set(r[0] for r in df.select("merchant").distinct().collect()) <= set(synthetic.MERCHANTS)
    nulls = df.select([F.count_if(F.col(c).isNull()) for c in df.columns]).first()
    assert sum(nulls) == 0
    assert all(round(r.amount * 100) == r.amount * 100 or abs(round(r.amount * 100) - r.amount * 100) < 1e-6
               for r in df.select("amount").limit(200).collect())


def _within_4_sigma(picked, n, fraction):
    return abs(picked - n * fraction) <= 4 * math.sqrt(n * fraction * (1 - fraction)) + 1


def test_injections_are_seeded_and_near_their_share(spark, small):
    base = cleaning.deduplicate(cleaning.business(raw_payments(spark, small))).cache()
    n = base.count()
    dup = defects.inject_duplicates(base, 0.02, seed=42)
    assert _within_4_sigma(dup.count() - n, n, 0.02)
    assert _sorted(cleaning.deduplicate(dup)) == _sorted(base)
    assert _sorted(dup) == _sorted(defects.inject_duplicates(base.repartition(3), 0.02, seed=42))

    neg = defects.inject_negatives(base, "amount", 0.05, seed=42)
    flipped = neg.join(base.withColumnRenamed("amount", "orig"), [c for c in base.columns if c != "amount"])
    changed = flipped.where(F.col("amount") != F.col("orig")).count()
    assert _within_4_sigma(changed, n, 0.05)

    codes = defects.inject_standard_codes(base, seed=42)
    assert _within_4_sigma(codes.where(F.col("currency") == "XYZ").count(), n, 0.003)
    nulls = defects.inject_standard_nulls(base, seed=42)
    assert codes.count() == n and nulls.count() == n
    added = nulls.where(F.col("merchant").isNull()).count() - base.where(F.col("merchant").isNull()).count()
    assert _within_4_sigma(added, n, 0.01)
    base.unpersist()


def test_generate_stage_round_trip(spark, scratch):
    back, written = generate(spark, 3000, scratch, seed=3)
    assert written == back.count()
    assert back.select("transaction_id").distinct().count() == 3000
    copies = back.groupBy(*back.columns).count().where("count > 1").count()
    assert back.count() - 3000 == back.groupBy("transaction_id").count().where("count > 1").count() == copies
    assert _within_4_sigma(back.count() - 3000, 3000, 0.02)


def test_copies_need_no_second_pass(spark):
    copied = defects.inject_duplicates(synthetic.synthesize(spark, 100), 0.5)
    assert copied._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    assert 100 < copied.count() < 200 and copied.distinct().count() == 100
