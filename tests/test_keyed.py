"""The stored keyed table: only touched buckets change, replays do nothing, half-written merges are redone."""

from pyspark.sql import functions as F

from paylake.plans import incremental, running
from paylake.operators import latest
from paylake.schema import DELIVERED_SCHEMA
from paylake.sources.keyed import KeyedTable
from paylake.sources.tables import raw_payments


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _table(spark, root, **kw):
    return KeyedTable(spark, root, spark.createDataFrame([], "k string, v int, at int").schema, ("k",), **kw)


def _changes(spark, rows):
    return spark.createDataFrame(rows, "k string, v int, at int")


def test_merges_replace_rows_and_rewrite_only_their_buckets(spark, scratch):
    table = _table(spark, scratch, buckets=8)
    assert table.version() == -1 and table.read().collect() == []
    first = table.merge(_changes(spark, [(str(i), i, 0) for i in range(100)] + [(None, -1, 0)]), 0)
    assert first == list(range(8))
    before = {r["k"]: r["f"] for r in table.read().select("k", F.input_file_name().alias("f")).collect()}
    touched = table.merge(_changes(spark, [("7", 70, 0), ("new", 1, 0), (None, -2, 0)]), 1)
    assert 1 <= len(touched) <= 3
    assert {r["k"]: r["v"] for r in table.read().collect()} == {str(i): i for i in range(100)} | {"7": 70, "new": 1, None: -2}
    after = {r["k"]: r["f"] for r in table.read().select("k", F.input_file_name().alias("f")).collect()}
    moved = {k for k in before if before[k] != after[k]}
    assert {"7", None} <= moved and len(moved) < 60


def test_replayed_and_half_written_merges(spark, scratch):
    table = _table(spark, scratch, buckets=4)
    table.merge(_changes(spark, [("a", 1, 0), ("b", 1, 0)]), 0)
    # A stop after the rows of merge 1 were written, but before it counted.
    _changes(spark, [("a", 99, 0)]).withColumn("bucket", F.lit(0)).write.partitionBy("bucket").parquet(f"{scratch}/rows/version=1")
    assert _rows(table.read()) == [("a", 1, 0), ("b", 1, 0)]
    table.merge(_changes(spark, [("a", 2, 0)]), 1)
    assert table.merge(_changes(spark, [("a", 3, 0)]), 1) == table.merge(_changes(spark, [("b", 3, 0)]), 0) == []
    assert _rows(table.read()) == [("a", 2, 0), ("b", 1, 0)]
    table.merge(_changes(spark, []), 5)
    assert table.version() == 5 and _rows(table.read()) == [("a", 2, 0), ("b", 1, 0)]


def test_order_and_sums_decide_what_stays(spark, scratch):
    newest = _table(spark, f"{scratch}/newest", order=("at",))
    newest.merge(_changes(spark, [("a", 1, 5), ("a", 2, 7), ("b", 1, 1)]), 0)
    newest.merge(_changes(spark, [("a", 3, 6), ("b", 2, 1)]), 1)
    assert _rows(newest.read()) == [("a", 2, 7), ("b", 2, 1)]
    sums = _table(spark, f"{scratch}/sums", combine=(F.sum("v").cast("int").alias("v"), F.max("at").alias("at")))
    for version in (0, 1, 1):
        sums.merge(_changes(spark, [("a", 1, version), ("a", 1, 0), (None, 4, 1)]), version)
    assert _rows(sums.read()) == [("a", 4, 1), (None, 8, 1)]


def test_only_changes_of_crowded_buckets_are_combined_twice(spark, scratch, monkeypatch):
    combined, fold = [], KeyedTable._fold
    monkeypatch.setattr(KeyedTable, "_fold", lambda self, rows, *keys: combined.append(rows.count()) or fold(self, rows, *keys))
    table = _table(spark, scratch, order=("at",), buckets=4)
    table.merge(_changes(spark, [(str(i), i, 0) for i in range(400)] + [(None, 1, 0), (None, 2, 1)]), 0)
    assert combined == [402]
    table.merge(_changes(spark, [(str(i), -i, 1) for i in range(400)] + [("often", i, i) for i in range(1000)]), 1)
    first, last = combined[1:]
    assert 1000 < first < 1300 and last == 401 + 401
    assert _rows(table.read()) == _rows(_changes(spark, [(str(i), -i, 1) for i in range(400)] + [(None, 2, 1), ("often", 999, 999)]))


def test_latest_records_do_not_depend_on_the_deliveries(spark, odd, scratch):
    raw = raw_payments(spark, odd)
    table = latest.latest_table(spark, scratch, buckets=3)
    for turn in (0, 1, 2):
        latest.merge_files(table, raw.where(F.pmod(F.xxhash64("source_file"), F.lit(3)) == turn), turn)
    columns, one = ("transaction_id", "source_file", "ingested_at"), latest.latest_records(raw)
    assert table.read().columns == DELIVERED_SCHEMA.fieldNames()
    assert _rows(table.read().select(*columns)) == _rows(one.select(*columns))
    newest = raw.groupBy("transaction_id").agg(F.max("ingested_at").alias("m")).where(F.col("transaction_id").isNotNull())
    assert one.join(newest, "transaction_id").where(F.col("m") != F.col("ingested_at")).count() == 0


def test_running_summaries_take_over_missing_batches(spark, small, scratch):
    raw = raw_payments(spark, small)
    half = raw.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0)
    assert running.take_deliveries(spark, half, scratch, 1000) == 1
    # A stop between the ingest of a batch and the update of the totals.
    incremental.ingest_next(spark, raw, scratch, 50)
    assert running.take_deliveries(spark, raw, scratch, 1000) == 2
    assert running.take_deliveries(spark, raw, scratch, 1000) == 0
    running.take_deliveries(spark, raw, f"{scratch}/once", 10_000)
    assert _rows(running.current_summaries(spark, scratch)) == _rows(running.current_summaries(spark, f"{scratch}/once"))
