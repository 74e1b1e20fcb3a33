"""What helps to contest a dispute: its payment, refunds given, and earlier purchases that nobody disputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions.money import MONEY
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.operators.reversals import REVERSAL_MATCHING_SQL, SETTLED_STATUSES
from paylake.sources.storage import materialize

_PLACE = ["customer_id", "merchant"]


def earlier_purchases(asked: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer, merchant and time in ``asked``: how many ``purchases`` came strictly before, and the latest one's time.

    Purchases are folded to one row per time and split by customer, merchant and time into ranges of similar
    size. Counts within a range are shifted by those of earlier ranges, so a busy customer spreads over many tasks.
    """
    bought = purchases.join(asked.select(*_PLACE).distinct(), _PLACE, "left_semi").groupBy(*_PLACE, "timestamp").agg(F.count(F.lit(1)).alias("n"))
    bought = bought.select(*_PLACE, "timestamp", "n", F.col("timestamp").alias("paid"), F.lit(1).alias("kind"))
    questions = asked.select(*_PLACE, "timestamp").distinct().select(
        *_PLACE, "timestamp", F.lit(0).cast("long").alias("n"), F.lit(None).cast("timestamp_ntz").alias("paid"), F.lit(0).alias("kind")
    )
    entries = bought.unionByName(questions).repartitionByRange(*_PLACE, "timestamp")
    entries = materialize(entries.withColumn("part", F.spark_partition_id()))

    # A question comes before purchases of its own time, so all that precede it are strictly earlier.
    within = Window.partitionBy(*_PLACE, "part").orderBy("timestamp", "kind").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(*_PLACE).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = entries.groupBy(*_PLACE, "part").agg(F.sum("n").alias("n"), F.max("paid").alias("paid"))
    shifts = parts.select(*_PLACE, "part", F.sum("n").over(before).alias("n0"), F.max("paid").over(before).alias("paid0"))
    running = entries.select(*_PLACE, "part", "timestamp", "kind", F.sum("n").over(within).alias("n"), F.max("paid").over(within).alias("paid"))
    zero = F.lit(0).cast("long")
    return running.where(F.col("kind") == 0).join(shifts, [*_PLACE, "part"]).select(
        *_PLACE, "timestamp", (F.coalesce("n", zero) + F.coalesce("n0", zero)).alias("earlier_purchases"), F.coalesce("paid", "paid0").alias("last_purchase")
    )


def dispute_evidence(cases: DataFrame, processed: DataFrame, reversals: DataFrame, matched: DataFrame) -> DataFrame:
    """One row per case: its payment, refunds booked before it was opened, and the customer's earlier purchases there.

    ``matched`` is the result of :func:`paylake.operators.reversals.match_reversals`. Without exactly one
    payment of the case's id all further columns are NULL. Purchases that any case names don't count.
    """
    cases = cases.select("case_id", "transaction_id", "opened_at")
    named = cases.select("transaction_id").distinct()
    facts = ["customer_id", "merchant", "timestamp", "amount_eur"]
    paid = (
        processed.join(named, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*facts)).alias("_p"))
        .where(F.col("_n") == 1)
        .select("transaction_id", "_p.*", F.lit(True).alias("_found"))
    )
    rows = materialize(cases.join(paid, "transaction_id", "left"))

    booked = reversals.dropDuplicates(["reversal_id"]).select("reversal_id", "booked_at")
    refunds = matched.where(F.col("status").isin(*SETTLED_STATUSES) & (F.col("kind") == "refund")).join(booked, "reversal_id")
    refunds = refunds.select("transaction_id", F.col("amount_eur").cast(MONEY).alias("_refund"), "booked_at")
    refunded = (
        rows.select("case_id", "transaction_id", "opened_at")
        .join(refunds, "transaction_id")
        .where(F.col("booked_at") < F.col("opened_at"))
        .groupBy("case_id")
        .agg(F.sum("_refund").alias("_refunded"))
    )
    known = lambda df: df.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    earlier = earlier_purchases(known(rows), known(processed.join(named, "transaction_id", "left_anti")))
    total = F.coalesce(F.col("_refunded"), F.lit(0).cast(MONEY)).cast("double")
    return rows.join(refunded, "case_id", "left").join(earlier, [*_PLACE, "timestamp"], "left").select(
        "case_id", "transaction_id", *facts, F.when(F.col("_found"), total).alias("refunded_eur"), "earlier_purchases", "last_purchase"
    )


DISPUTE_EVIDENCE_SQL = f"""
WITH processed AS ({PROCESSED_SQL}), matched AS ({REVERSAL_MATCHING_SQL}),
single AS (SELECT * FROM processed WHERE transaction_id IN (SELECT transaction_id FROM processed GROUP BY 1 HAVING count(*) = 1)),
refunds AS (
  SELECT m.transaction_id, m.amount_eur, b.booked_at FROM matched m
  JOIN (SELECT DISTINCT reversal_id, booked_at FROM payment_reversals) b USING (reversal_id)
  WHERE m.kind = 'refund' AND m.status IN ('matched', 'excess')
),
refunded AS (
  SELECT case_id, sum(CAST(amount_eur AS DECIMAL(20,2))) AS eur FROM dispute_cases c
  JOIN refunds r ON r.transaction_id = c.transaction_id AND r.booked_at < c.opened_at GROUP BY case_id
),
quiet AS (SELECT * FROM processed p WHERE NOT EXISTS (SELECT 1 FROM dispute_cases d WHERE d.transaction_id = p.transaction_id)),
earlier AS (
  SELECT c.case_id, count(q.merchant) AS n, max(q."timestamp") AS latest FROM dispute_cases c JOIN single s USING (transaction_id)
  LEFT JOIN quiet q ON q.customer_id = s.customer_id AND q.merchant = s.merchant AND q."timestamp" < s."timestamp"
  WHERE s.customer_id IS NOT NULL AND s."timestamp" IS NOT NULL GROUP BY c.case_id
)
SELECT case_id, c.transaction_id, s.customer_id, s.merchant, s."timestamp", s.amount_eur,
       CASE WHEN s.merchant IS NOT NULL THEN CAST(coalesce(r.eur, 0) AS DOUBLE) END AS refunded_eur,
       e.n AS earlier_purchases, e.latest AS last_purchase
FROM dispute_cases c LEFT JOIN single s ON s.transaction_id = c.transaction_id
LEFT JOIN refunded r USING (case_id) LEFT JOIN earlier e USING (case_id)
"""
