"""Incremental ingest: merge newly arrived raw files into the processed table, batch by batch.

State lives in a store folder:

- ``commits/batch=N``: the files of committed batch N (written last, so a batch
  counts only once its outputs are complete);
- ``processed/batch=N``: the processed rows added by batch N, with their record keys;
- ``keys/batch=N/month=M``: record keys (half a SHA-256 of the ten business columns) of those rows, by month
  of payment. Copies of a record share its month, so a batch looks only at the months that it touches;
- ``arrivals/...``: the rows waiting for ingest, laid out by batch, so that each batch reads only its own.

A run takes the oldest uncommitted files (by arrival), drops records already
merged by committed batches with an anti-join on the record key, writes batch N
with overwrite and then commits it. A stop before the commit leaves batch N
uncommitted; the next run recomputes it from the same files and replaces the
partial output, so nothing is lost or counted twice. A file offered again
after its commit is skipped.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.operators import cleaning
from paylake.operators.ranking import number_rows
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import BUSINESS_COLUMNS, PROCESSED_SCHEMA
from paylake.sources.storage import exists, materialize

_COMMIT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("batch", T.LongType())]
)
_KEY_SCHEMA = T.StructType(
    [T.StructField("_key", T.BinaryType()), T.StructField("batch", T.LongType()), T.StructField("month", T.IntegerType())]
)


#: Delivered files whose names are sent to every task; more of them are joined by a shuffle.
BROADCAST_FILES = 1_000_000
#: Waiting batches that every task writes a file for; the rows of more batches are sorted by batch first.
UNSORTED_BATCHES = 16


def _short_key(hexadecimal):
    """The first 16 bytes of a record key, a quarter of its text and still different for any two records in practice."""
    return F.substring(F.unhex(hexadecimal), 1, 16)


def _month():
    """Month of payment as one number, such as 202503; 0 without a time."""
    return F.coalesce(F.year("timestamp") * 100 + F.month("timestamp"), F.lit(0))


@dataclass
class IngestRun:
    batch: int | None
    files: int
    rows_added: int


def _read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def committed_files(spark: SparkSession, store: str) -> DataFrame:
    """(source_file, batch) of every committed file."""
    return _read_partitioned(spark, f"{store}/commits", _COMMIT_SCHEMA)


def last_batch(spark: SparkSession, store: str) -> int:
    row = committed_files(spark, store).agg(F.max("batch").alias("b")).first()
    return -1 if row is None or row["b"] is None else int(row["b"])


def ingest_next(
    spark: SparkSession, raw: DataFrame, store: str, max_files: int, rules: Rules = DEFAULT_RULES
) -> IngestRun:
    """Merge the next ``max_files`` uncommitted files of ``raw`` (oldest arrival first)."""
    store = store.rstrip("/")
    done = last_batch(spark, store)
    committed = committed_files(spark, store).where(F.col("batch") <= F.lit(done))
    pending = (
        raw.select("source_file", "ingested_at")
        .groupBy("source_file")
        .agg(F.max("ingested_at").alias("ingested_at"))
        .join(committed, "source_file", "left_anti")
        .orderBy("ingested_at", "source_file")
        .limit(int(max_files))
    )
    pending = materialize(pending.select("source_file"))
    files = pending.count()
    if not files:
        return IngestRun(None, 0, 0)
    batch = done + 1
    taken = F.broadcast(pending) if files <= BROADCAST_FILES else pending
    rows = cleaning.business(raw.join(taken, "source_file", "left_semi"))
    valid = cleaning.keep_positive(cleaning.keep_currencies(rows, rules)).withColumn("month", _month())
    months = [r["month"] for r in valid.select("month").distinct().collect()]
    seen = _read_partitioned(spark, f"{store}/keys", _KEY_SCHEMA).where(F.col("month").isin(months) & (F.col("batch") <= F.lit(done)))
    # Older stores hold whole keys as text.
    known = F.when(F.length("_key") > 16, _short_key(F.col("_key").cast("string"))).otherwise(F.col("_key"))
    # Dealt by key once, the rows are compared with each other and with those of earlier batches.
    keyed = cleaning.equal_together(valid.withColumn("_key", _short_key(cleaning.record_key())), "_key")
    kept = keyed.distinct().join(seen.select(known.alias("_key")), "_key", "left_anti")
    filled = cleaning.fill_missing(kept, "merchant", rules.merchant_placeholder)
    processed = filled.select(*BUSINESS_COLUMNS, "_key").withColumns(cleaning.feature_columns(rules))
    processed.write.mode("overwrite").parquet(f"{store}/processed/batch={batch}")
    written = spark.read.parquet(f"{store}/processed/batch={batch}")
    keys = written.select("_key", _month().alias("month"))
    keys.write.mode("overwrite").partitionBy("month").parquet(f"{store}/keys/batch={batch}")
    added_rows = written.count()
    pending.write.mode("overwrite").parquet(f"{store}/commits/batch={batch}")
    return IngestRun(batch, files, added_rows)


def processed_table(spark: SparkSession, store: str) -> DataFrame:
    """The processed table over all committed batches."""
    store = store.rstrip("/")
    done = last_batch(spark, store)
    schema = T.StructType(PROCESSED_SCHEMA.fields + [T.StructField("batch", T.LongType())])
    table = _read_partitioned(spark, f"{store}/processed", schema)
    return table.where(F.col("batch") <= F.lit(done)).select(*PROCESSED_SCHEMA.fieldNames())


def ingest_all(
    spark: SparkSession, raw: DataFrame, store: str, max_files: int, rules: Rules = DEFAULT_RULES
) -> list[IngestRun]:
    """Merge every uncommitted file of ``raw``, ``max_files`` at a time, oldest arrival first."""
    arrivals = f"{store.rstrip('/')}/arrivals/{uuid4().hex}"
    files = raw.groupBy("source_file").agg(F.max("ingested_at").alias("_arrival"))
    waiting = files.join(committed_files(spark, store), "source_file", "left_anti")
    numbered = number_rows(waiting, [F.col("_arrival"), F.col("source_file")], "_place")
    turns = numbered.select("source_file", F.floor((F.col("_place") - 1) / int(max_files)).cast("int").alias("_turn"))
    last = numbered.agg(F.max("_place").alias("n")).first()["n"] or 0
    staged = raw.join(F.broadcast(turns) if last <= BROADCAST_FILES else turns, "source_file")
    batches = -(-last // int(max_files))
    if batches > UNSORTED_BATCHES:
        staged = staged.repartitionByRange("_turn", "source_file", "transaction_id")
    staged.write.partitionBy("_turn").parquet(arrivals)
    runs = []
    for turn in range(batches):
        rows = spark.read.schema(raw.schema).parquet(f"{arrivals}/_turn={turn}")
        runs.append(ingest_next(spark, rows, store, max_files, rules))
    return runs
