"""Payments that were probably booked twice under different transaction ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.operators.cleaning import PROCESSED_SQL
from paylake.sources.storage import materialize

#: Width of an amount's bucket on the logarithmic scale. Amounts within 1% of each other differ by less.
_WIDTH = 0.0101


def _with_company(rows: DataFrame) -> DataFrame:
    """Rows whose customer paid the same merchant again on that day, the day before or the day after.

    Days are counted first, so a busy customer's payments don't meet in one task.
    """
    keys = ["customer_id", "merchant", "day"]
    order = Window.partitionBy("customer_id", "merchant").orderBy("day")
    days = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("payments"))
    close = (F.col("payments") > 1) | (F.date_diff("day", F.lag("day").over(order)) == 1) | (F.date_diff(F.lead("day").over(order), "day") == 1)
    return rows.join(days.select(*keys, close.alias("close")).where("close").drop("close"), keys, "left_semi")


def double_bookings(processed: DataFrame) -> DataFrame:
    """Pairs of payments of one customer to one merchant, at most 24 hours and 1% of the larger amount apart.

    Payments meet only in the buckets of their customer, merchant, day and amount, and each also looks
    into the neighbouring days and amounts. Payments without another one near them, which are most, are left
    out before. However busy a customer is, a bucket holds little more than real
    repeats. Rows without an id, customer or time are left out.
    """
    cents = F.round(F.col("amount_eur") * 100)
    rows = processed.where("transaction_id is not null and customer_id is not null and timestamp is not null").select(
        "customer_id", "merchant", F.col("transaction_id").alias("id"), F.col("timestamp").alias("at"), F.col("amount_eur").alias("eur"), cents.alias("cents"),
        F.to_date("timestamp").alias("day"), F.floor(F.log(F.greatest(cents, F.lit(0.5))) / _WIDTH).alias("size"),
    )
    rows = materialize(_with_company(materialize(rows)))
    own = ("id", "at", "eur", "cents")
    first = rows.select("customer_id", "merchant", "day", "size", *[F.col(c).alias(f"first_{c}") for c in own])
    second = rows.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn("near", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
    second = second.select(
        "customer_id", "merchant", F.date_sub("day", F.col("back")).alias("day"), (F.col("size") + F.col("near")).alias("size"),
        *[F.col(c).alias(f"second_{c}") for c in own],
    )
    later = (F.col("first_at") < F.col("second_at")) | ((F.col("first_at") == F.col("second_at")) & (F.col("first_id") < F.col("second_id")))
    near = (F.col("second_at") <= F.col("first_at") + F.expr("INTERVAL 24 HOURS")) & (
        100 * F.abs(F.col("first_cents") - F.col("second_cents")) <= F.greatest("first_cents", "second_cents")
    )
    pairs = first.join(second, ["customer_id", "merchant", "day", "size"]).where(later & near & (F.col("first_id") != F.col("second_id")))
    return pairs.select(
        "customer_id", "merchant", F.col("first_id").alias("first_transaction_id"), F.col("second_id").alias("second_transaction_id"),
        F.col("first_at").alias("first_timestamp"), F.col("second_at").alias("second_timestamp"),
        F.col("first_eur").alias("first_amount_eur"), F.col("second_eur").alias("second_amount_eur"),
    )


# Reference SQL (DuckDB dialect) over a view ``payment_raw``: a plain search through all pairs.
DOUBLE_BOOKINGS_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
rows AS (SELECT customer_id, merchant, transaction_id AS id, "timestamp" AS at, amount_eur AS eur, CAST(round(amount_eur * 100) AS HUGEINT) AS cents
         FROM processed WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT customer_id, merchant, a.id AS first_transaction_id, b.id AS second_transaction_id,
       a.at AS first_timestamp, b.at AS second_timestamp, a.eur AS first_amount_eur, b.eur AS second_amount_eur
FROM rows a JOIN rows b USING (customer_id, merchant)
WHERE a.id <> b.id AND (a.at, a.id) < (b.at, b.id) AND b.at <= a.at + INTERVAL 24 HOURS
  AND 100 * abs(a.cents - b.cents) <= greatest(a.cents, b.cents)
"""
