"""Fifteen hand-made raw rows covering the cleaning and summary edge cases."""

import pytest

from paylake.operators import cleaning

# Made-up payment rows for the test: repeated rows, NULL merchant and customer,
# zero, negative and missing amounts, unlisted currencies, unknown methods, a
# NULL timestamp and a time inside the spring-forward gap of Europe/Amsterdam.
EDGE_CSV = """transaction_id,customer_id,timestamp,merchant,amount,currency,payment_method,country,device,category
T01,C1,2024-01-01 00:00:00,A,500.00,EUR,Credit Card,Netherlands,Mobile,Food
T01,C1,2024-01-01 00:00:00,A,500.00,EUR,Credit Card,Netherlands,Mobile,Food
T02,C2,2024-01-05 23:59:59.999999,A,500.01,EUR,Debit Card,Germany,Tablet,Food
T03,C3,2024-01-06 00:00:00,,8.75,USD,Net Banking,India,Mobile,Bills
T03,C3,2024-01-06 00:00:00,,8.75,USD,Net Banking,India,Mobile,Bills
T04,,2024-01-07 12:00:00,B,5000.00,INR,Crypto Potato,India,Desktop,Travel
T05,C4,2024-01-02 08:00:00,B,-20.00,EUR,Credit Card,Germany,Mobile,Food
T06,C4,2024-01-02 09:00:00,B,0.00,EUR,Credit Card,Germany,Mobile,Food
T07,C4,2024-01-02 10:00:00,B,,EUR,Credit Card,Germany,Mobile,Food
T08,C5,2024-01-03 10:00:00,B,-30.00,XYZ,Credit Card,Germany,Mobile,Food
T09,C5,2024-01-03 11:00:00,B,30.00,GBP,Credit Card,Germany,Mobile,Food
T10,C5,2024-01-03 12:00:00,B,30.00,,Credit Card,Germany,Mobile,Food
T11,C6,,B,50.00,EUR,Cash,,Mobile,
T12,C7,2024-03-31 02:30:00,Unknown,0.40,INR,Debit Card,Netherlands,Mobile,Bills
T12,C7,2024-03-31 02:30:00,,0.40,INR,Debit Card,Netherlands,Mobile,Bills
"""


def _pairs(df, key, measure="total_revenue_eur"):
    return [(r[key], r["transactions"], round(r[measure], 2)) for r in df.collect()]


def test_no_python_udfs_and_filters_reach_the_scan(spark, small):
    from paylake import jobs

    plan = jobs.filter_valid_currency(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(currency" in plan or "PushedFilters: [IsNotNull(currency), In(currency" in plan
    processed_plan = jobs.processed_transactions(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in processed_plan and "BatchEvalPython" not in processed_plan
    assert "ReadSchema" in processed_plan and "source_file" not in processed_plan.split("ReadSchema")[1].split("\n")[0]


def test_quality_pass_scans_the_raw_table_once(spark, small):
    from paylake import jobs

    plan = jobs.audit_report(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
