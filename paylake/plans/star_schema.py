"""The processed payments as a fact table with four dimensions, for report tools.

Keys are hashes of the values that a dimension row stands for, and days are numbered by their date. A later
run over more files thus gives every value its earlier key without looking it up, and the fact table
is written without a join or a shuffle of its own.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import calendar
from paylake.functions.hashing import record_key
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import PROCESSED_COLUMNS
from paylake.sources.storage import materialize

PAYMENT_TYPE = ("currency", "payment_method", "country", "device", "category")
#: Dimension -> its key column, which the fact table has too.
KEYS = {"dim_merchant": "merchant_key", "dim_customer": "customer_key", "dim_day": "day_key", "dim_payment_type": "payment_type_key"}
UNKNOWN_DAY = 0


def _key(*columns: str) -> Column:
    """128 bits of a hash over the named values, in hexadecimal digits; NULL is a value of its own."""
    return F.left(record_key({c: F.col(c) for c in columns}), F.lit(32))


def _day_key(day: Column) -> Column:
    """A date as the number yyyymmdd."""
    return F.coalesce(F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day), F.lit(UNKNOWN_DAY))


def _days(processed: DataFrame, rules: Rules) -> DataFrame:
    """All days from the first payment to the last, and a row without a day if payments without a time occur."""
    day = F.to_date("timestamp")
    span = processed.agg(F.min(day).alias("first"), F.max(day).alias("last"), F.count_if(F.col("timestamp").isNull()).alias("unknown"))
    dated = F.when(F.col("first").isNotNull(), F.sequence("first", "last")).otherwise(F.array().cast("array<date>"))
    undated = F.when(F.col("unknown") > 0, F.array(F.lit(None).cast("date"))).otherwise(F.array().cast("array<date>"))
    name = calendar.day_name(F.col("day"))
    return span.select(F.explode(F.concat(dated, undated)).alias("day")).select(
        _day_key(F.col("day")).alias("day_key"), "day", name.alias("day_of_week"), calendar.day_number(name).alias("day_number"),
        calendar.is_weekend_day(name, rules.weekend_days).alias("is_weekend"),
    )


def star_tables(processed: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The fact table and its dimensions, by name."""
    ts = F.col("timestamp")
    midnight = F.unix_date(F.to_date(ts)) * F.lit(calendar.MICROS_PER_DAY)
    fact = processed.select(
        _key("merchant").alias("merchant_key"), _key("customer_id").alias("customer_key"), _day_key(F.to_date(ts)).alias("day_key"),
        _key(*PAYMENT_TYPE).alias("payment_type_key"), (calendar.ntz_epoch_micros(ts) - midnight).alias("micros_of_day"),
        "transaction_id", "amount", "amount_eur", "hour", "high_value", "international",
    )
    member = lambda key, *columns: processed.select(*columns).distinct().select(_key(*columns).alias(key), *columns)
    return {
        "dim_merchant": member("merchant_key", "merchant"),
        "dim_customer": member("customer_key", "customer_id"),
        "dim_day": _days(processed, rules),
        "dim_payment_type": member("payment_type_key", *PAYMENT_TYPE),
        "fact_payments": fact,
    }


def publish_star(processed: DataFrame, root: str, rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Writes the five tables under ``root`` and checks that every payment finds its dimension rows; returns the folders."""
    spark = processed.sparkSession
    paths = {}
    for name, table in star_tables(materialize(processed), rules).items():
        paths[name] = f"{root.rstrip('/')}/{name}"
        table.write.mode("overwrite").parquet(paths[name])
    fact = spark.read.parquet(paths["fact_payments"])
    for name, key in KEYS.items():
        members = spark.read.parquet(paths[name]).groupBy(key).count()
        lost = fact.select(key).distinct().join(members.where("count = 1"), key, "left_anti")
        if not lost.isEmpty():
            raise ValueError(f"payments without exactly one row in {name}")
    return paths


def joined_back(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """The processed payments again, from the written tables."""
    rows = spark.read.parquet(paths["fact_payments"])
    for name, key in KEYS.items():
        rows = rows.join(spark.read.parquet(paths[name]), key)
    at = F.timestamp_add("MICROSECOND", F.col("micros_of_day"), F.col("day").cast("timestamp_ntz"))
    return rows.withColumn("timestamp", at).select(*PROCESSED_COLUMNS)


def table_rows(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Rows that each written table holds."""
    counts = [spark.read.parquet(path).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name, path in paths.items()]
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


STAR_ROWS_SQL = f"""
WITH processed AS ({PROCESSED_SQL})
SELECT 'dim_merchant' AS table_name, count(*) AS rows FROM (SELECT DISTINCT merchant FROM processed)
UNION ALL SELECT 'dim_customer', count(*) FROM (SELECT DISTINCT customer_id FROM processed)
UNION ALL SELECT 'dim_day', coalesce(date_diff('day', min("timestamp"), max("timestamp")) + 1, 0) + CAST(count(*) > count("timestamp") AS INT) FROM processed
UNION ALL SELECT 'dim_payment_type', count(*) FROM (SELECT DISTINCT currency, payment_method, country, device, category FROM processed)
UNION ALL SELECT 'fact_payments', count(*) FROM processed
"""
