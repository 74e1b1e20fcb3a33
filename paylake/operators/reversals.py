"""Refunds and chargebacks: which payment each returns, and what merchants keep after them.

Bookings can arrive several times under one ``reversal_id``; such rows are copies and count once.
A payment is found by its transaction id. Per payment, bookings are added up in an aggregate that
combines map-side, so a payment with very many bookings doesn't burden one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.flags import is_finite_positive
from paylake.functions.money import MONEY, to_eur
from paylake.operators.cleaning import PROCESSED_SQL, RATE_SQL, cents_sql, valid_currency
from paylake.operators.disputes import case_outcomes
from paylake.operators.summaries import summarize
from paylake.rules import DEFAULT_RULES, Rules

KINDS = ("refund", "chargeback")
SETTLED_STATUSES = ("matched", "excess")


def booked_eur(rules: Rules = DEFAULT_RULES) -> Column:
    """A booking's amount in euros; NULL for an unlisted currency or an amount that isn't finite and positive."""
    usable = valid_currency(F.col("currency"), rules) & is_finite_positive(F.col("amount"))
    return F.when(usable, to_eur(F.col("amount"), F.col("currency"), rules))


def match_reversals(reversals: DataFrame, processed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each booking with the payment that it returns and a status.

    The status is the first that applies: ``invalid`` (unusable amount or unknown kind), ``no_payment``,
    ``ambiguous`` (several payments share the id), ``excess`` (the payment's valid bookings return more
    than was paid) or ``matched``. ``merchant`` and ``paid_eur`` are those of the payment if it is the only one.
    """
    valid = F.coalesce(F.col("kind").isin(*KINDS), F.lit(False)) & F.col("amount_eur").isNotNull()
    booked = (
        reversals.dropDuplicates(["reversal_id"])
        .withColumn("amount_eur", booked_eur(rules))
        .select("reversal_id", "transaction_id", "kind", "amount_eur", valid.alias("_valid"))
    )
    returned = booked.where("_valid").groupBy("transaction_id").agg(F.sum(F.col("amount_eur").cast(MONEY)).alias("_returned"))
    ids = booked.select("transaction_id").distinct()
    payments = (
        processed.select("transaction_id", "merchant", "amount_eur")
        .join(ids, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("_payments"), F.min("merchant").alias("_merchant"), F.min("amount_eur").alias("_paid"))
        .join(returned, "transaction_id", "left")
    )
    single = F.col("_payments") == 1
    status = (
        F.when(~F.col("_valid"), "invalid")
        .when(F.col("_payments").isNull(), "no_payment")
        .when(~single, "ambiguous")
        .when(F.col("_returned") > F.col("_paid").cast(MONEY), "excess")
        .otherwise("matched")
    )
    return booked.join(payments, "transaction_id", "left").select(
        "reversal_id",
        "transaction_id",
        "kind",
        "amount_eur",
        F.when(single, F.col("_merchant")).alias("merchant"),
        F.when(single, F.col("_paid")).alias("paid_eur"),
        status.alias("status"),
    )


def net_revenue(processed: DataFrame, matched: DataFrame) -> DataFrame:
    """Per merchant: gross revenue, refunds and chargebacks of its payments, and what is left.

    ``matched`` is the result of :func:`match_reversals`; bookings without a single payment don't count.
    """
    gross = summarize(processed, "merchant", with_mean=False, keep_exact=True)
    cents = F.col("amount_eur").cast(MONEY)
    returned = (
        matched.where(F.col("status").isin(*SETTLED_STATUSES))
        .groupBy("merchant")
        .agg(*[F.sum(F.when(F.col("kind") == kind, cents)).alias(f"_{kind}") for kind in KINDS])
    )
    none = F.lit(0).cast(MONEY)
    refunds, chargebacks = (F.coalesce(F.col(f"_{kind}"), none) for kind in KINDS)
    return gross.join(returned, "merchant", "left").select(
        "merchant",
        "transactions",
        F.col("total_revenue_eur").alias("gross_revenue_eur"),
        refunds.cast("double").alias("refunds_eur"),
        chargebacks.cast("double").alias("chargebacks_eur"),
        (F.col("_exact_total") - refunds - chargebacks).cast("double").alias("net_revenue_eur"),
    )


def settlement_check(cases: DataFrame, reversals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Charged-back disputes against the chargebacks booked, with the loss in euros.

    ``settled`` and ``not_booked`` are lost disputes with and without a booking, ``overturned`` are won
    disputes that were booked all the same, and ``no_case`` are bookings without a dispute.
    """
    loss = F.coalesce(booked_eur(rules), F.lit(0.0)).cast(MONEY)
    booked = (
        reversals.where(F.col("kind") == "chargeback")
        .dropDuplicates(["reversal_id"])
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("bookings"), F.sum(loss).cast("double").alias("loss_eur"))
    )
    outcomes = case_outcomes(cases).select("transaction_id", "claim_reason", "chargeback")
    lost, has_booking = F.col("chargeback"), F.col("bookings") > 0
    status = (
        F.when(lost & has_booking, "settled")
        .when(lost, "not_booked")
        .when(F.col("chargeback").isNotNull(), "overturned")
        .otherwise("no_case")
    )
    return (
        outcomes.join(booked, "transaction_id", "full_outer")
        .fillna({"bookings": 0, "loss_eur": 0.0})
        .where(lost | has_booking)
        .select("transaction_id", "claim_reason", "chargeback", "bookings", "loss_eur", status.alias("status"))
    )


_BOOKED_EUR_SQL = (
    f"CASE WHEN currency IN ('EUR', 'USD', 'INR') AND isfinite(amount) AND amount > 0 THEN {cents_sql(f'amount * ({RATE_SQL})')} END"
)

REVERSAL_MATCHING_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
b AS (SELECT DISTINCT reversal_id, transaction_id, kind, {_BOOKED_EUR_SQL} AS amount_eur FROM payment_reversals),
v AS (SELECT *, amount_eur IS NOT NULL AND coalesce(kind IN ('refund', 'chargeback'), false) AS valid FROM b),
p AS (SELECT transaction_id, count(*) AS n, any_value(merchant) AS merchant, any_value(amount_eur) AS paid
      FROM processed GROUP BY transaction_id),
r AS (SELECT transaction_id, sum(CAST(amount_eur AS DECIMAL(20,2))) AS returned FROM v WHERE valid GROUP BY transaction_id)
SELECT reversal_id, v.transaction_id, kind, amount_eur,
       CASE WHEN n = 1 THEN merchant END AS merchant, CASE WHEN n = 1 THEN paid END AS paid_eur,
       CASE WHEN NOT valid THEN 'invalid' WHEN n IS NULL THEN 'no_payment' WHEN n > 1 THEN 'ambiguous'
            WHEN returned > CAST(paid AS DECIMAL(20,2)) THEN 'excess' ELSE 'matched' END AS status
FROM v LEFT JOIN p ON v.transaction_id = p.transaction_id LEFT JOIN r ON v.transaction_id = r.transaction_id
"""

NET_MERCHANT_REVENUE_SQL = f"""
WITH m AS ({REVERSAL_MATCHING_SQL}),
g AS (SELECT merchant, count(*) AS n, sum(CAST(amount_eur AS DECIMAL(20,2))) AS gross FROM ({PROCESSED_SQL}) GROUP BY merchant),
r AS (SELECT merchant, coalesce(sum(CAST(amount_eur AS DECIMAL(20,2))) FILTER (kind = 'refund'), 0) AS refunds,
             coalesce(sum(CAST(amount_eur AS DECIMAL(20,2))) FILTER (kind = 'chargeback'), 0) AS chargebacks
      FROM m WHERE status IN ('matched', 'excess') GROUP BY merchant)
SELECT merchant, CAST(n AS BIGINT) AS transactions, CAST(gross AS DOUBLE) AS gross_revenue_eur,
       CAST(coalesce(refunds, 0) AS DOUBLE) AS refunds_eur, CAST(coalesce(chargebacks, 0) AS DOUBLE) AS chargebacks_eur,
       CAST(gross - coalesce(refunds, 0) - coalesce(chargebacks, 0) AS DOUBLE) AS net_revenue_eur
FROM g LEFT JOIN r USING (merchant)
"""

CHARGEBACK_SETTLEMENT_SQL = f"""
WITH c AS (SELECT transaction_id, arg_max(chargeback, (opened_at, case_id)) AS chargeback,
                  arg_max(claim_reason, (opened_at, case_id)) AS claim_reason
           FROM dispute_cases GROUP BY transaction_id),
b AS (SELECT transaction_id, count(*) AS bookings, sum(CAST(coalesce(eur, 0) AS DECIMAL(20,2))) AS loss
      FROM (SELECT DISTINCT reversal_id, transaction_id, {_BOOKED_EUR_SQL} AS eur FROM payment_reversals WHERE kind = 'chargeback')
      GROUP BY transaction_id)
SELECT coalesce(c.transaction_id, b.transaction_id) AS transaction_id, claim_reason, chargeback,
       CAST(coalesce(bookings, 0) AS BIGINT) AS bookings, CAST(coalesce(loss, 0) AS DOUBLE) AS loss_eur,
       CASE WHEN chargeback IS NULL THEN 'no_case' WHEN NOT chargeback THEN 'overturned'
            WHEN bookings IS NULL THEN 'not_booked' ELSE 'settled' END AS status
FROM c FULL JOIN b ON c.transaction_id = b.transaction_id WHERE chargeback OR bookings IS NOT NULL
"""
