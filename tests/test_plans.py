"""Plan shapes that keep the jobs cheap at scale: one shuffle for the processed table,
one scan for the ETL stage, pruned columns and pushed filters."""

import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators import cleaning, summaries
from paylake.plans.etl import processed_with_audit
from paylake.sources.tables import raw_payments


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def no_cached_tables(spark):
    # Cached tables from other tests would replace scans in these plans.
    spark.catalog.clearCache()


def test_processed_table_needs_one_shuffle(spark, small):
    plan = _plan(cleaning.process(raw_payments(spark, small)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(amount), In(currency" in plan


def test_etl_scans_raw_once_and_observes_the_audit(spark, small):
    processed, _ = processed_with_audit(raw_payments(spark, small))
    plan = _plan(processed)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert "CollectMetrics" in plan


@pytest.mark.parametrize(
    "job",
    [
        "audit_by_source_file",
        "audit_duplicate_rows",
        "audit_report",
        "cleaning_funnel",
        "processed_transactions",
        "approx_daily_active_customers",
        "approx_amount_quantiles_by_category",
    ],
)
def test_records_are_compared_in_tasks_of_bounded_size(spark, small, monkeypatch, job):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    rows = raw_payments(spark, small).count()
    plan = _plan(getattr(jobs, job)(spark, small))
    dealt = plan.rindex("Exchange hashpartitioning")
    assert f", {-(-rows // 100)}), REPARTITION_BY_NUM" in plan[dealt:]
    # No task of the scan holds the records of its whole file split.
    assert "Aggregate" not in plan[dealt:]


def test_summaries_read_only_the_columns_they_need(spark, small):
    stored = raw_payments(spark, small).select("merchant", "amount", "currency")
    plan = _plan(summaries.summarize(stored.withColumn("amount_eur", F.col("amount")), "merchant"))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<merchant:string,amount:double>"


def test_top_k_does_not_sort_everything(spark, small):
    plan = _plan(summaries.customer_summary(cleaning.process(raw_payments(spark, small))))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job", ["customer_running_spend", "customer_churn_flags", "amount_outliers_by_category", "amount_anomaly_model"]
)
def test_cleaning_runs_once_where_its_rows_are_used_twice(spark, small, job):
    # The stored rows replace the scan and the dedup in what is left of the plan.
    assert "FileScan" not in _plan(getattr(jobs, job)(spark, small))
