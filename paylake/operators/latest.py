"""Keyed upsert view: the most recent delivery of each transaction id.

``max_by`` over the arrival time is a mergeable aggregate, so the latest record
per id is found with map-side combining (a hot id costs one partial row per
task). A stored table keeps the view current: new files are merged into it by id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.schema import DELIVERED_SCHEMA
from paylake.sources.keyed import KeyedTable

_COLUMNS = DELIVERED_SCHEMA.fieldNames()


def latest_records(delivered: DataFrame) -> DataFrame:
    """One row per non-NULL transaction id: the record of its latest arrival."""
    rows = delivered.where(F.col("transaction_id").isNotNull())
    latest = F.max_by(F.struct(*_COLUMNS), F.col("ingested_at"))
    return rows.groupBy("transaction_id").agg(latest.alias("_r")).select("_r.*")


def latest_table(spark: SparkSession, root: str, buckets: int = 16) -> KeyedTable:
    """The stored view in folder ``root``; merge delivered rows that have a transaction id into it."""
    return KeyedTable(spark, root, DELIVERED_SCHEMA, ("transaction_id",), order=("ingested_at",), buckets=buckets)


def merge_files(table: KeyedTable, delivered: DataFrame, number: int) -> list[int]:
    """Merge delivery ``number`` into the stored view, replacing older records of the same id."""
    return table.merge(delivered.where(F.col("transaction_id").isNotNull()), number)
