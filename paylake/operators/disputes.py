"""Dispute cases: current outcome per payment and dispute rates per merchant.

A payment's current outcome is its latest case (by ``opened_at``, ties by the
larger ``case_id``). ``max_by`` over a struct ordering keeps this a mergeable
aggregate, so reopened cases of one payment are combined map-side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.operators.cleaning import PROCESSED_SQL


def case_outcomes(cases: DataFrame) -> DataFrame:
    """One row per disputed transaction id: case count, first opening and the latest case's outcome."""
    latest = F.max_by(
        F.struct("case_id", "chargeback", "claim_reason"), F.struct("opened_at", "case_id")
    )
    return (
        cases.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("cases"), F.min("opened_at").alias("first_opened"), latest.alias("_l"))
        .select(
            "transaction_id",
            "cases",
            "first_opened",
            F.col("_l.case_id").alias("latest_case_id"),
            F.col("_l.chargeback").alias("chargeback"),
            F.col("_l.claim_reason").alias("claim_reason"),
        )
    )


def with_outcome(processed: DataFrame, cases: DataFrame) -> DataFrame:
    """Processed rows with ``disputed`` and the current ``chargeback`` outcome (NULL when undisputed)."""
    outcomes = case_outcomes(cases).select("transaction_id", "chargeback", F.lit(True).alias("disputed"))
    joined = processed.join(outcomes, "transaction_id", "left")
    return joined.withColumn("disputed", F.coalesce(F.col("disputed"), F.lit(False)))


def dispute_rate_by_merchant(processed: DataFrame, cases: DataFrame) -> DataFrame:
    """Payments, disputed payments, chargebacks and chargeback rate per merchant."""
    rows = with_outcome(processed.select("transaction_id", "merchant"), cases)
    return (
        rows.groupBy("merchant")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(F.col("disputed")).alias("disputed"),
            F.count_if(F.coalesce(F.col("chargeback"), F.lit(False))).alias("chargebacks"),
        )
        .withColumn("chargeback_rate", F.col("chargebacks") / F.col("payments"))
    )


DISPUTE_CASE_OUTCOMES_SQL = """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS cases, min(opened_at) AS first_opened,
       arg_max(case_id, (opened_at, case_id)) AS latest_case_id,
       arg_max(chargeback, (opened_at, case_id)) AS chargeback,
       arg_max(claim_reason, (opened_at, case_id)) AS claim_reason
FROM dispute_cases GROUP BY transaction_id
"""

DISPUTE_RATE_BY_MERCHANT_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
o AS (SELECT transaction_id, arg_max(chargeback, (opened_at, case_id)) AS chargeback
      FROM dispute_cases GROUP BY transaction_id)
SELECT merchant, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(o.transaction_id) AS BIGINT) AS disputed,
       CAST(count(*) FILTER (WHERE o.chargeback) AS BIGINT) AS chargebacks,
       count(*) FILTER (WHERE o.chargeback) / count(*) AS chargeback_rate
FROM processed p LEFT JOIN o USING (transaction_id)
GROUP BY merchant
"""


def chargeback_rate_by_claim_reason(cases: DataFrame) -> DataFrame:
    """Disputed payments, chargebacks and chargeback rate per claim reason of the current case.

    Reasons are compared without case or surrounding blanks; a missing reason
    is its own group.
    """
    outcomes = case_outcomes(cases).withColumn("claim_reason", F.lower(F.trim(F.col("claim_reason"))))
    return (
        outcomes.groupBy("claim_reason")
        .agg(
            F.count(F.lit(1)).alias("disputed"),
            F.count_if(F.coalesce(F.col("chargeback"), F.lit(False))).alias("chargebacks"),
        )
        .withColumn("chargeback_rate", F.col("chargebacks") / F.col("disputed"))
    )


CHARGEBACK_RATE_BY_CLAIM_REASON_SQL = """
WITH o AS (
  SELECT transaction_id, arg_max(chargeback, (opened_at, case_id)) AS chargeback,
         lower(trim(arg_max(claim_reason, (opened_at, case_id)))) AS claim_reason
  FROM dispute_cases GROUP BY transaction_id
)
SELECT claim_reason, CAST(count(*) AS BIGINT) AS disputed,
       CAST(count(*) FILTER (WHERE chargeback) AS BIGINT) AS chargebacks,
       count(*) FILTER (WHERE chargeback) / count(*) AS chargeback_rate
FROM o GROUP BY claim_reason
"""
