"""Models: nearest-centre assignment, a separable held-out task and the trend fit against numpy."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from paylake.operators import cleaning, models
from paylake.sources.tables import raw_payments


def test_segments_assign_every_known_customer(spark, small):
    processed = cleaning.process(raw_payments(spark, small))
    seg = models.customer_segments(processed, k=4).cache()
    known = processed.where(F.col("customer_id").isNotNull()).select("customer_id").distinct().count()
    assert seg.count() == known == seg.select("customer_id").distinct().count()
    assert {r.segment for r in seg.select("segment").distinct().collect()} <= set(range(4))
    again = models.customer_segments(processed, k=4)
    assert sorted(map(tuple, seg.select("customer_id", "segment").collect())) == sorted(
        map(tuple, again.select("customer_id", "segment").collect())
    )


def test_classifier_learns_a_separable_rule(spark):
    # Made-up disputed payments for the test: every credit-card payment above
    # 300 euros is charged back, nothing else is.
    rows = []
    for i in range(600):
        method = ["Credit Card", "Debit Card", "Net Banking"][i % 3]
        amount = float(20 + (i * 37) % 900)
        rows.append(
            (f"T{i:05d}", "C1", dt.datetime(2025, 1, 1 + i % 28, i % 24), "M", amount, "EUR", method,
             "Germany", "Mobile", "Food", amount, i % 24, "Monday", False, amount > 500, True)
        )
    from paylake.schema import PROCESSED_SCHEMA

    processed = spark.createDataFrame(rows, PROCESSED_SCHEMA)
    cases = processed.select(
        F.monotonically_increasing_id().alias("case_id"),
        "transaction_id",
        F.lit(dt.datetime(2025, 2, 1)).alias("opened_at"),
        F.lit("fraud").alias("claim_reason"),
        ((F.col("payment_method") == "Credit Card") & (F.col("amount_eur") > 300)).alias("chargeback"),
    )
    trained = models.train_chargeback_model(processed, cases)
    assert trained.test_rows > 50 and trained.test_auc > 0.9
    scored = models.score_chargebacks(trained.model, processed)
    assert scored.count() == 600
    assert scored.where((F.col("chargeback_probability") < 0) | (F.col("chargeback_probability") > 1)).count() == 0


def test_trend_matches_numpy_least_squares(spark, small):
    processed = cleaning.process(raw_payments(spark, small))
    series = models.daily_revenue(processed).toPandas()
    merchant = series.groupby("merchant").size().idxmax()
    s = series[series["merchant"] == merchant].sort_values("day")
    t = np.array([(d - dt.date(2000, 1, 1)).days for d in s["day"]], dtype=float)
    slope, _ = np.polyfit(t, s["revenue_eur"].to_numpy(), 1)
    got = models.forecast_daily_revenue(processed, 3).where(F.col("merchant") == merchant).collect()
    assert len(got) == 3 and {r.days_ahead for r in got} == {1, 2, 3}
    assert abs(got[0].trend_eur_per_day - slope) <= 1e-6 * max(1.0, abs(slope))
    assert all(r.forecast_revenue_eur >= 0 for r in got)


def test_backtest_scores_every_merchant_day(spark, small):
    processed = cleaning.process(raw_payments(spark, small))
    merchants = processed.where(F.col("timestamp").isNotNull()).select("merchant").distinct().count()
    rows = {r.model: r for r in models.backtest_forecast(processed, 7).collect()}
    assert set(rows) == {"forecast", "trend_weekday", "trailing_mean"} and all(r.mae >= 0 for r in rows.values())
    assert {r.days for r in rows.values()} == {7 * merchants}


def test_all_merchants_are_forecast_from_the_last_day_of_the_data(spark):
    # Made-up sales for the test: one merchant stopped selling in January.
    days = [("open", dt.datetime(2025, 1, 1) + dt.timedelta(days=i), 10.0) for i in range(60)]
    days += [("closed", dt.datetime(2025, 1, 1) + dt.timedelta(days=i), 10.0) for i in range(10)]
    sales = spark.createDataFrame(days, "merchant string, timestamp timestamp_ntz, amount_eur double")
    got = models.forecast_daily_revenue(sales, 2).collect()
    assert {(r.merchant, r.forecast_date) for r in got} == {
        (m, dt.date(2025, 3, d)) for m in ("open", "closed") for d in (2, 3)
    }
    assert all(abs(r.forecast_revenue_eur - 10) < 1e-6 for r in got if r.merchant == "open")
    assert all(r.forecast_revenue_eur < 1 for r in got if r.merchant == "closed")


def test_segments_on_no_or_one_customer(spark, small):
    processed = cleaning.process(raw_payments(spark, small))
    assert models.customer_segments(processed.limit(0)).count() == 0
    first = processed.where(F.col("customer_id").isNotNull()).select("customer_id").first()[0]
    lone = models.customer_segments(processed.where(F.col("customer_id") == first)).collect()
    assert [(r.customer_id, r.segment) for r in lone] == [(first, 0)]


def test_the_claim_reason_tells_more_than_chance(spark, data_root):
    from paylake import jobs

    assert jobs.chargeback_classifier(spark, f"{data_root}/sf0.1").first()["test_auc"] > 0.65
