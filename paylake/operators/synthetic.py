"""Seeded stand-in transactions, generated in parallel from ``spark.range``.

Every value is a hash of (seed, column, row number), so the rows depend only
on the seed and the number, never on partitioning, and columns are drawn
independently. Generation runs in the executors; nothing passes through the
driver.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.hashing import bounded
from paylake.operators.quality import CODE_DOMAINS
from paylake.schema import BUSINESS_COLUMNS

# Merchants of generated transactions, unless the caller names others.
MERCHANTS = tuple(f"Merchant {i}" for i in range(1, 21))

# Customer numbers CUST1000..CUST9999 and amounts 5.00..5000.00 in cents.
FIRST_CUSTOMER = 1000
CUSTOMERS = 9000
MIN_CENTS = 500
CENT_VALUES = 499_501

DEFAULT_START = datetime(2025, 1, 1)
DEFAULT_END = datetime(2026, 1, 1)


def _pick(values, seed: int, salt: str, n) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (bounded(seed, salt, len(values), n) + 1).cast("int"))


def synthesize(
    spark: SparkSession,
    rows: int,
    *,
    seed: int = 42,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    merchants=MERCHANTS,
    currencies=CODE_DOMAINS["currency"],
    payment_methods=CODE_DOMAINS["payment_method"],
    countries=CODE_DOMAINS["country"],
    devices=CODE_DOMAINS["device"],
    categories=CODE_DOMAINS["category"],
    partitions: int | None = None,
) -> DataFrame:
    """``rows`` clean transactions numbered 1..rows with the raw schema and no NULLs.

    ``transaction_id`` is 'TXN' and the number zero-padded to at least 6
    digits; timestamps fall in [start, end) with whole seconds.
    """
    span_seconds = int((end - start).total_seconds())
    if span_seconds <= 0:
        raise ValueError("end must be after start")
    n = F.col("id")
    ids = spark.range(1, int(rows) + 1, numPartitions=partitions)
    start_ntz = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    offset = bounded(seed, "timestamp", span_seconds, n)
    cents = bounded(seed, "amount", CENT_VALUES, n) + F.lit(MIN_CENTS)
    return ids.select(
        F.format_string("TXN%06d", n).alias("transaction_id"),
        F.concat(F.lit("CUST"), (bounded(seed, "customer", CUSTOMERS, n) + F.lit(FIRST_CUSTOMER)).cast("string")).alias(
            "customer_id"
        ),
        F.timestamp_add("SECOND", offset, start_ntz).alias("timestamp"),
        _pick(merchants, seed, "merchant", n).alias("merchant"),
        (cents.cast("double") / F.lit(100.0)).alias("amount"),
        _pick(currencies, seed, "currency", n).alias("currency"),
        _pick(payment_methods, seed, "payment_method", n).alias("payment_method"),
        _pick(countries, seed, "country", n).alias("country"),
        _pick(devices, seed, "device", n).alias("device"),
        _pick(categories, seed, "category", n).alias("category"),
    ).select(*BUSINESS_COLUMNS)


def common_merchants(raw: DataFrame, count: int = 20) -> tuple[str, ...]:
    """The ``count`` merchants with most rows, so that stand-in transactions can name the same ones."""
    rows = raw.where("merchant is not null").groupBy("merchant").count().orderBy(F.desc("count"), "merchant").limit(count)
    return tuple(r["merchant"] for r in rows.collect()) or MERCHANTS
