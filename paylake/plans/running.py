"""The six published summaries, kept current while raw files arrive.

Every delivery goes through the incremental ingest, which commits its files and adds only records that
no earlier file held. The processed rows that it added are summed up per group and merged into one
stored table of totals. Earlier files and their processed rows are not read again, and a summary is
read off the totals. The totals remember the last ingested batch that they hold, so that after a
stop they take over just the missing ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylake.functions.money import MONEY
from paylake.operators import summaries
from paylake.plans import incremental
from paylake.plans.publish import SUMMARY_NAMES
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import PROCESSED_SCHEMA
from paylake.sources.keyed import KeyedTable

#: Summary -> column of its groups, and whether it reports the largest payment.
GROUPS = {
    "merchant_summary": ("merchant", True),
    "time_summary": ("day_of_week", False),
    "category_summary": ("category", True),
    "country_summary": ("country", False),
    "payment_summary": ("payment_method", False),
    "customer_summary": ("customer_id", True),
}
_KEYS = ("summary", "label", "hour")
_TOTALS = T.StructType([
    T.StructField("summary", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("exact", T.DecimalType(38, 2)),
    T.StructField("largest_eur", T.DoubleType()),
])


def totals_table(spark: SparkSession, store: str, buckets: int = 16) -> KeyedTable:
    """Stored totals per summary and group; merging adds to them."""
    add = (
        F.sum("transactions").alias("transactions"),
        F.sum("exact").cast(MONEY).alias("exact"),
        F.max("largest_eur").alias("largest_eur"),
    )
    return KeyedTable(spark, f"{store.rstrip('/')}/totals", _TOTALS, _KEYS, combine=add, buckets=buckets)


def group_totals(processed: DataFrame) -> DataFrame:
    """Count, exact sum and largest payment per summary and group, from one pass over processed rows."""
    groups = F.array(*[
        F.struct(
            F.lit(name).alias("summary"),
            F.col(column).alias("label"),
            (F.col("hour") if name == "time_summary" else F.lit(None)).cast("int").alias("hour"),
            (F.col("amount_eur") if largest else F.lit(None)).cast("double").alias("largest_eur"),
        )
        for name, (column, largest) in GROUPS.items()
    ])
    rows = processed.select("amount_eur", F.explode(groups).alias("g")).select("amount_eur", "g.*")
    return rows.groupBy(*_KEYS).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount_eur").cast(MONEY)).alias("exact"),
        F.max("largest_eur").alias("largest_eur"),
    )


def take_deliveries(
    spark: SparkSession, raw: DataFrame, store: str, max_files: int, rules: Rules = DEFAULT_RULES, buckets: int = 16
) -> int:
    """Ingests the files of ``raw`` that are new, ``max_files`` at a time, and adds them to the totals; returns the batches added."""
    store = store.rstrip("/")
    incremental.ingest_all(spark, raw, store, max_files, rules)
    totals = totals_table(spark, store, buckets)
    missing = range(totals.version() + 1, incremental.last_batch(spark, store) + 1)
    for batch in missing:
        added = spark.read.schema(PROCESSED_SCHEMA).parquet(f"{store}/processed/batch={batch}")
        totals.merge(group_totals(added), batch)
    return len(missing)


def current_summaries(spark: SparkSession, store: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All rows of the six summaries as of the last delivery, the top customers chosen among all of them."""
    total = F.col("exact").cast("double")
    rows = totals_table(spark, store).read().select(
        *_KEYS, "transactions", total.alias("total_eur"), (total / F.col("transactions")).alias("average_eur"), "largest_eur"
    )
    customers = F.col("summary") == "customer_summary"
    return rows.where(~customers).unionByName(summaries.top_k(rows.where(customers), "total_eur", "label", rules.top_customers))


def _summary_sql(name: str) -> str:
    column, largest = GROUPS[name]
    own = getattr(summaries, f"{name.upper()}_SQL")
    total = "total_spent_eur" if name == "customer_summary" else "total_revenue_eur"
    return (
        f"SELECT '{name}' AS summary, {column} AS label, {'hour' if name == 'time_summary' else 'NULL::INT'} AS hour, transactions, "
        f"{total} AS total_eur, average_transaction_eur AS average_eur, {'largest_transaction_eur' if largest else 'NULL::DOUBLE'} AS largest_eur FROM ({own}) t"
    )


# Reference SQL (DuckDB dialect) over a view ``payment_raw``: the summaries of a full run.
CURRENT_SUMMARIES_SQL = "\nUNION ALL\n".join(_summary_sql(name) for name in SUMMARY_NAMES)
