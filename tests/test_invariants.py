"""Invariants across operators: per-file counts add up, summaries reconcile, failures are loud."""

import pytest
from pyspark.sql import functions as F

from paylake.operators import cleaning, quality, summaries
from paylake.sources.tables import raw_payments


def test_per_file_counts_add_up_to_the_audit(spark, odd):
    raw = raw_payments(spark, odd)
    per_file = quality.audit_by_source_file(raw)
    cols = ["raw_rows", "missing_merchants", "missing_customers", "negative_amounts",
            "invalid_currencies", "invalid_payment_methods"]
    summed = per_file.agg(*[F.sum(c).alias(c) for c in cols]).first().asDict()
    whole = quality.audit_report(raw).first().asDict()
    assert summed == {c: whole[c] for c in cols}
    # Copies inside a file are a subset of all copies.
    assert per_file.agg(F.sum("duplicate_rows")).first()[0] <= whole["duplicate_rows"]


def test_funnel_never_grows(spark, odd):
    rows = [r.rows for r in quality.cleaning_funnel(raw_payments(spark, odd)).collect()]
    assert rows == sorted(rows, reverse=True)


def test_dimension_summaries_equal_the_single_summaries(spark, small):
    processed = cleaning.process(raw_payments(spark, small))
    together = summaries.dimension_summaries(processed)
    for dim in summaries.DIMENSIONS:
        one = summaries.summarize(processed, dim).select(F.col(dim).alias("value"), "transactions", "total_revenue_eur")
        mine = together.where(F.col("dimension") == dim).select("value", "transactions", "total_revenue_eur")
        assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, mine.collect()), key=repr)


def test_unbalanced_summaries_fail_the_run(spark):
    # Made-up reconciliation rows for the test: one summary lost a payment.
    rows = spark.createDataFrame(
        [("merchant_summary", 10, 100.0, True), ("country_summary", 9, 90.0, False)],
        "summary string, transactions bigint, total_revenue_eur double, balanced boolean",
    )
    with pytest.raises(summaries.UnbalancedSummary, match="country_summary"):
        summaries.check_balanced(rows)


def test_shares_add_up_to_one(spark, small):
    shares = summaries.merchant_revenue_share(cleaning.process(raw_payments(spark, small)))
    total = shares.agg(F.sum("revenue_share")).first()[0]
    assert abs(total - 1.0) < 1e-9
    assert shares.where(F.col("revenue_rank") == 1).count() >= 1
