"""The payment tables of a data folder, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from paylake.schema import DELIVERED_SCHEMA

PAYMENT_RAW = "payment_raw"
PAYMENT_CSV_LINES = "payment_csv_lines"
FX_RATES = "fx_rates"
DISPUTE_CASES = "dispute_cases"
PAYMENT_REVERSALS = "payment_reversals"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payment records with the explicit delivered schema (ten business columns, file, arrival)."""
    return spark.read.schema(DELIVERED_SCHEMA).parquet(table_path(data_dir, PAYMENT_RAW))
