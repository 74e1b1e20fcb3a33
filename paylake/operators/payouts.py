"""Monthly payouts to merchants: what they earned less what was returned, debts carried forward."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions.calendar import utc_date
from paylake.functions.money import MONEY
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.operators.reversals import REVERSAL_MATCHING_SQL, SETTLED_STATUSES
from paylake.sources.storage import materialize


def payout_statement(processed: DataFrame, reversals: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per merchant and month, from its first month to the last one of any merchant.

    ``matched`` is the result of :func:`paylake.operators.reversals.match_reversals`; only bookings with a
    single payment count, in the UTC month of booking. Payments without a time and their bookings don't.

    What a merchant has been paid in all is the highest that its earnings have ever stood at, as a payout is
    made whenever they rise above that. Payouts and debts thus follow from running totals over its months.
    """
    timeless = processed.where(F.col("timestamp").isNull()).select("transaction_id").distinct()
    booked = reversals.dropDuplicates(["reversal_id"]).select("reversal_id", F.trunc(utc_date(F.col("booked_at")), "month").alias("month"))
    returned = (
        matched.where(F.col("status").isin(*SETTLED_STATUSES))
        .join(timeless, "transaction_id", "left_anti")
        .join(booked, "reversal_id")
        .select("merchant", "month", F.lit(0).cast(MONEY).alias("gross"), F.col("amount_eur").cast(MONEY).alias("returned"))
    )
    earned = processed.select(
        "merchant", F.trunc(F.to_date("timestamp"), "month").alias("month"), F.col("amount_eur").cast(MONEY).alias("gross"), F.lit(0).cast(MONEY).alias("returned")
    )
    moves = earned.unionByName(returned).where(F.col("month").isNotNull())
    months = materialize(moves.groupBy("merchant", "month").agg(F.sum("gross").alias("gross"), F.sum("returned").alias("returned")))
    last = months.agg(F.max("month")).first()[0]

    # The gap after a merchant's month is filled up to its next one, or up to the last month of all.
    own = Window.partitionBy("merchant").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(own), -1), F.lit(last))
    spread = months.withColumn("until", until)
    every = F.explode(F.sequence("month", "until", F.expr("interval 1 month")))
    spread = spread.select("merchant", F.col("month").alias("own"), "gross", "returned", every.alias("month"))
    here = lambda c: F.when(F.col("month") == F.col("own"), F.col(c)).otherwise(F.lit(0)).cast(MONEY).alias(c)
    spread = spread.select("merchant", "month", here("gross"), here("returned"))

    upto = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stands = spread.withColumn("stand", F.sum(F.col("gross") - F.col("returned")).over(upto).cast(MONEY))
    paid = F.greatest(F.max("stand").over(upto), F.lit(0).cast(MONEY))
    stands = stands.withColumn("paid", paid)
    before = F.coalesce(F.lag("paid").over(own), F.lit(0).cast(MONEY))
    return stands.select(
        "merchant",
        "month",
        F.col("gross").cast("double").alias("gross_eur"),
        F.col("returned").cast("double").alias("returned_eur"),
        (F.col("paid") - before).cast("double").alias("payout_eur"),
        (F.col("stand") - F.col("paid")).cast("double").alias("carried_forward_eur"),
    )


PAYOUT_STATEMENT_SQL = f"""
WITH RECURSIVE processed AS ({PROCESSED_SQL}), matched AS ({REVERSAL_MATCHING_SQL}),
moves AS (
  SELECT merchant, CAST(date_trunc('month', "timestamp") AS DATE) AS month, CAST(amount_eur AS DECIMAL(20,2)) AS gross, CAST(0 AS DECIMAL(20,2)) AS returned
  FROM processed WHERE "timestamp" IS NOT NULL
  UNION ALL
  SELECT m.merchant, CAST(date_trunc('month', make_timestamp(epoch_us(b.booked_at))) AS DATE), CAST(0 AS DECIMAL(20,2)), CAST(m.amount_eur AS DECIMAL(20,2))
  FROM matched m JOIN (SELECT DISTINCT reversal_id, booked_at FROM payment_reversals) b USING (reversal_id)
  JOIN processed p ON p.transaction_id = m.transaction_id
  WHERE m.status IN ('matched', 'excess') AND p."timestamp" IS NOT NULL
),
sums AS (SELECT merchant, month, sum(gross) AS gross, sum(returned) AS returned FROM moves GROUP BY ALL),
steps AS (
  SELECT merchant, month, gross, returned, CAST(gross - returned AS DECIMAL(38,2)) AS balance
  FROM sums WHERE (merchant, month) IN (SELECT (merchant, min(month)) FROM sums GROUP BY merchant)
  UNION ALL
  SELECT s.merchant, CAST(s.month + INTERVAL 1 MONTH AS DATE), coalesce(n.gross, 0), coalesce(n.returned, 0),
         CAST(least(s.balance, 0) + coalesce(n.gross, 0) - coalesce(n.returned, 0) AS DECIMAL(38,2))
  FROM steps s LEFT JOIN sums n ON n.merchant = s.merchant AND n.month = s.month + INTERVAL 1 MONTH
  WHERE s.month < (SELECT max(month) FROM sums)
)
SELECT merchant, month, CAST(gross AS DOUBLE) AS gross_eur, CAST(returned AS DOUBLE) AS returned_eur,
       CAST(greatest(balance, 0) AS DOUBLE) AS payout_eur, CAST(least(balance, 0) AS DOUBLE) AS carried_forward_eur
FROM steps
"""
