"""Published summaries, uploads and merchant names: damage is found, merges repeat, spellings join."""

import pytest
from pyspark.sql import functions as F

from paylake.operators import cleaning, summaries
from paylake.plans import etl, publish
from paylake.sources.tables import load, raw_payments


def test_a_damaged_summary_folder_fails_the_run(spark, small, scratch):
    processed = cleaning.process(raw_payments(spark, small))
    paths = publish.publish(processed, scratch, names=["category_summary", "country_summary"])
    read = {name: spark.read.parquet(path) for name, path in paths.items()}
    assert summaries.check_balanced(summaries.reconciliation(processed, read)).count() == 2
    kept = read["country_summary"].orderBy("transactions").limit(1).collect()
    spark.createDataFrame(kept, read["country_summary"].schema).write.mode("overwrite").parquet(paths["country_summary"])
    read["country_summary"] = spark.read.parquet(paths["country_summary"])
    with pytest.raises(summaries.UnbalancedSummary, match="country_summary"):
        summaries.check_balanced(summaries.reconciliation(processed, read))


def test_merging_uploads_twice_changes_nothing(spark, small, scratch):
    raw, lines = raw_payments(spark, small), load(spark, small, "payment_csv_lines")
    once, counts = etl.merge_uploads(spark, raw, lines, f"{scratch}/once")
    twice, _ = etl.merge_uploads(spark, raw, lines.unionByName(lines), f"{scratch}/twice")
    assert counts["loaded"] > 0 and once.verification.rows == twice.verification.rows
    first, second = (spark.read.parquet(r.processed_path) for r in (once, twice))
    assert first.exceptAll(second).isEmpty()
    without, _ = etl.merge_uploads(spark, raw, lines.limit(0), f"{scratch}/without")
    assert spark.read.parquet(without.processed_path).exceptAll(cleaning.process(raw)).isEmpty()
    assert without.verification.rows == cleaning.process(raw).count() <= once.verification.rows


def test_spellings_of_a_merchant_share_a_row(spark):
    # Made-up merchant names for the test.
    names = ["Café Noir", " CAFÉ  NOIR\t", "cafe noir", "Straße", "STRASSE"]
    paid = spark.createDataFrame([(n, 1.25) for n in names], "merchant string, amount_eur double")
    got = {r.merchant: r.transactions for r in summaries.merchant_summary_normalised(paid).collect()}
    assert got == {"café noir": 2, "cafe noir": 1, "strasse": 2}


def test_a_huge_amount_does_not_stop_a_summary(spark):
    paid = spark.createDataFrame([("a", 1e19), ("a", 1.0), ("b", 2.5)], "merchant string, amount_eur double")
    got = {r.merchant: r.total_revenue_eur for r in summaries.merchant_summary(paid).collect()}
    assert got == {"a": pytest.approx(1e19), "b": 2.5}


def test_rows_are_numbered_in_order_over_all_ranges(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("id"))
    from paylake.operators.ranking import number_rows

    assert number_rows(rows, [F.col("id").desc()]).where("position != 1000 - id").isEmpty()
