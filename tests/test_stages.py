"""Whole stages: end-to-end restarts and incremental ingest without double counting."""

import pytest
from pyspark.sql import functions as F

from paylake.operators import cleaning
from paylake.plans import end_to_end, incremental
from paylake.sources.tables import raw_payments


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_restart_after_a_stop_gives_the_same_outputs(spark, small, scratch):
    raw = raw_payments(spark, small)
    whole = _rows(end_to_end.run_end_to_end(spark, raw, f"{scratch}/once"))
    for stop in ("processed", "audit", "country_summary"):
        root = f"{scratch}/resumed-{stop}"
        with pytest.raises(end_to_end.Interrupted):
            end_to_end.run_end_to_end(spark, raw, root, stop_after=stop)
        assert _rows(end_to_end.run_end_to_end(spark, raw, root)) == whole
    again = end_to_end.run_end_to_end(spark, raw, f"{scratch}/once")
    assert _rows(again) == whole
    merchants = spark.read.parquet(f"{scratch}/once/merchant_summary").collect()
    assert [r.total_revenue_eur for r in merchants] == sorted((r.total_revenue_eur for r in merchants), reverse=True)


def test_incremental_ingest_equals_one_batch_run(spark, odd, scratch):
    raw = raw_payments(spark, odd)
    want = _rows(cleaning.process(raw))
    runs = incremental.ingest_all(spark, raw, scratch, max_files=700)
    assert len(runs) >= 3
    assert _rows(incremental.processed_table(spark, scratch)) == want
    # A file offered again (here: every file) adds nothing.
    assert incremental.ingest_next(spark, raw, scratch, 700).batch is None
    assert _rows(incremental.processed_table(spark, scratch)) == want


def test_ingest_keeps_short_keys_and_knows_older_ones(spark, odd, scratch):
    raw = raw_payments(spark, odd)
    incremental.ingest_all(spark, raw, scratch, max_files=10_000)
    keys = spark.read.parquet(f"{scratch}/keys/batch=0")
    assert {len(r["_key"]) for r in keys.collect()} == {16}
    # A store as it was written before: whole keys as text.
    valid = cleaning.keep_positive(cleaning.keep_currencies(raw)).withColumn("_key", cleaning.record_key())
    valid.select("_key", incremental._month().alias("month")).distinct().write.mode("overwrite").partitionBy("month").parquet(f"{scratch}/keys/batch=0")
    runs = incremental.ingest_all(spark, raw.withColumn("source_file", F.concat(F.lit("again-"), "source_file")), scratch, max_files=10_000)
    assert [run.rows_added for run in runs] == [0]


def test_incremental_resumes_after_an_uncommitted_batch(spark, small, scratch):
    raw = raw_payments(spark, small)
    incremental.ingest_next(spark, raw, scratch, 200)
    # Simulate a stop after batch 1 wrote its rows but before it committed its files.
    partial = raw.where(F.col("source_file") > "txn_2025")
    partial_rows = cleaning.process(partial).limit(5)
    partial_rows.write.mode("overwrite").parquet(f"{scratch}/processed/batch=1")
    incremental.ingest_all(spark, raw, scratch, 200)
    assert _rows(incremental.processed_table(spark, scratch)) == _rows(cleaning.process(raw))


def test_date_partitioned_write_round_trip(spark, odd, scratch):
    from paylake.schema import PROCESSED_SCHEMA
    from paylake.sources import parquet as pq

    processed = cleaning.process(raw_payments(spark, odd))
    pq.write_by_event_date(processed, scratch)
    back = pq.read_by_event_date(spark, scratch, PROCESSED_SCHEMA)
    assert _rows(back.drop("event_date")) == _rows(processed)
    assert back.where(F.col("event_date").isNull() != F.col("timestamp").isNull()).count() == 0
    assert back.where(F.to_date("timestamp") != F.col("event_date")).count() == 0
    one_day = back.where(F.col("event_date") == F.lit("2025-03-30").cast("date"))
    assert "PartitionFilters: [isnotnull(event_date" in one_day._jdf.queryExecution().executedPlan().toString()


def test_a_second_run_replaces_the_outputs_of_the_first(spark, small, scratch):
    raw = raw_payments(spark, small)
    part = raw.where(F.hour("timestamp") < 6)
    root = f"{scratch}/again"
    end_to_end.run_end_to_end(spark, part, root)
    assert _rows(end_to_end.run_end_to_end(spark, raw, root)) == _rows(end_to_end.run_end_to_end(spark, raw, f"{scratch}/new"))
    with pytest.raises(end_to_end.Interrupted):
        end_to_end.run_end_to_end(spark, part, root, stop_after="category_summary")
    end_to_end.run_end_to_end(spark, raw, root)
    assert spark.read.parquet(f"{root}/processed").count() == cleaning.process(raw).count()


def test_ingest_stores_rows_and_keys_once(spark, small, scratch):
    incremental.ingest_all(spark, raw_payments(spark, small), scratch, max_files=10_000)
    stored = spark.read.parquet(f"{scratch}/processed/batch=0")
    assert _rows(stored.select("_key")) == _rows(spark.read.parquet(f"{scratch}/keys/batch=0").select("_key"))
    assert "_key" not in incremental.processed_table(spark, scratch).columns
