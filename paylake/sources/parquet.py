"""Parquet reads and writes of payment tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.calendar import event_date
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.schema import DELIVERED_SCHEMA


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table with its stored schema, or with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Raw payment records as stored, with the explicit twelve-column schema."""
    return spark.read.schema(DELIVERED_SCHEMA).parquet(path)


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet, replacing whatever the folder held; returns the path."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_ordered(df: DataFrame, path: str, order) -> str:
    """Write a sorted summary, replacing earlier output; each file holds one range of the order."""
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return path


def read_ordered(spark: SparkSession, path: str, order) -> DataFrame:
    """A summary written by :func:`write_ordered`, in its order (Spark reads files in any order)."""
    return spark.read.parquet(path).orderBy(*order)


@dataclass
class Verification:
    """What a written table holds when read back."""

    schema: T.StructType
    rows: int
    sample: list


def verify_table(spark: SparkSession, path: str, n: int = 5) -> Verification:
    """Read a written table back and report its schema, row count and ``n`` rows."""
    back = spark.read.parquet(path)
    return Verification(back.schema, back.count(), back.limit(n).collect())


def schema_report(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """One row per stored column: 1-based position, name, type and the table's row count.

    The row count is one aggregate over the read-back table (Parquet footers
    answer it); the schema rows come from the file metadata, not the data.
    """
    back = spark.read.parquet(path)
    back.limit(n).show(n, truncate=False)
    rows = back.count()
    meta = [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(back.schema.fields)]
    return spark.createDataFrame(meta, "position int, column_name string, data_type string, rows bigint")


PARTITION_COLUMN = "event_date"


def write_by_event_date(df: DataFrame, path: str) -> str:
    """Write rows into one folder per event date (NULL timestamps share one folder).

    Rows are range-partitioned on (timestamp, transaction_id) first, so each
    task writes a contiguous run of dates (few files per folder), and a date,
    or even a single instant, holding many rows is split across several tasks
    instead of landing in one.
    """
    dated = df.withColumn(PARTITION_COLUMN, event_date(F.col("timestamp")))
    (
        dated.repartitionByRange(F.col("timestamp"), F.col("transaction_id"))
        .write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    return path


def read_by_event_date(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`write_by_event_date`, with ``event_date`` as a date column."""
    full = T.StructType(schema.fields + [T.StructField(PARTITION_COLUMN, T.DateType())])
    return spark.read.schema(full).parquet(path)


# Reference SQL (DuckDB dialect) over a view ``payment_raw``.
_PROCESSED_TYPES = (
    ("transaction_id", "string"), ("customer_id", "string"), ("timestamp", "timestamp_ntz"),
    ("merchant", "string"), ("amount", "double"), ("currency", "string"), ("payment_method", "string"),
    ("country", "string"), ("device", "string"), ("category", "string"), ("amount_eur", "double"),
    ("hour", "int"), ("day_of_week", "string"), ("is_weekend", "boolean"), ("high_value", "boolean"),
    ("international", "boolean"),
)

SCHEMA_REPORT_SQL = (
    f"WITH processed AS ({PROCESSED_SQL}), n AS (SELECT CAST(count(*) AS BIGINT) AS rows FROM processed) "
    "SELECT CAST(v.position AS INTEGER) AS position, v.column_name, v.data_type, n.rows FROM (VALUES "
    + ", ".join(f"({i + 1}, '{name}', '{kind}')" for i, (name, kind) in enumerate(_PROCESSED_TYPES))
    + ") v(position, column_name, data_type), n"
)

ROWS_PER_EVENT_DATE_SQL = (
    f'WITH processed AS ({PROCESSED_SQL}) SELECT CAST("timestamp" AS DATE) AS event_date, '
    "CAST(count(*) AS BIGINT) AS rows FROM processed GROUP BY 1"
)
