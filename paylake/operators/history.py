"""What was known before: features of a payment from earlier payments, and months as they closed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions.calendar import MICROS_PER_HOUR, ntz_epoch_micros
from paylake.functions.money import MONEY
from paylake.operators import cleaning
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import BUSINESS_COLUMNS
from paylake.sources.storage import materialize

SECONDS_PER_DAY = 86_400
# Look-back spans in hours, by the suffix of their columns.
SPANS = {"24h": 24, "30d": 720}
#: Payments of one customer that a single task goes through.
BUSY_PAYMENTS = 250_000
_PAYMENT = ("transaction_id", "customer_id", "timestamp", "amount_eur")


def earlier_totals(instants: DataFrame) -> DataFrame:
    """Per customer and time: payments and spend before it and before each look-back start, and the previous time.

    ``instants`` has one row per (customer_id, timestamp) with ``n`` and ``cents``. Every instant is also
    entered where its look-back spans start, so that a span's total is the difference of two running totals.
    The entries are split by customer and time into ranges of similar size, and running totals of a range
    are shifted by those of the customer's earlier ranges. A customer with very many payments thus spreads
    over many tasks.
    """
    none = F.lit(0).cast(MONEY)
    entry = [F.struct(F.lit(0).alias("back"), F.col("n"), F.col("cents").cast(MONEY).alias("cents"), F.col("timestamp").alias("paid"))]
    for hours in SPANS.values():
        nothing = F.lit(None).cast("timestamp_ntz").alias("paid")
        entry.append(F.struct(F.lit(hours).alias("back"), F.lit(0).cast("long").alias("n"), none.alias("cents"), nothing))
    entries = instants.select("customer_id", "timestamp", F.inline(F.array(*entry)))
    entries = entries.withColumn("at", F.col("timestamp") - F.make_dt_interval(hours="back"))
    ranged = materialize(entries.repartitionByRange("customer_id", "at").withColumn("part", F.spark_partition_id()))

    # Look-back starts come before a payment of the same time, so "preceding" always means strictly earlier.
    within = Window.partitionBy("customer_id", "part").orderBy("at", F.col("back").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("customer_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy("customer_id", "part")
        .agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"), F.max("paid").alias("paid"))
        .select(
            "customer_id", "part",
            F.sum("n").over(before).alias("n0"), F.sum("cents").over(before).alias("cents0"), F.max("paid").over(before).alias("paid0"),
        )
    )
    running = ranged.select(
        "customer_id", "part", "timestamp", "back",
        F.sum("n").over(within).alias("n"), F.sum("cents").over(within).alias("cents"), F.max("paid").over(within).alias("paid"),
    ).join(shifts, ["customer_id", "part"])
    n = F.coalesce("n", F.lit(0)) + F.coalesce("n0", F.lit(0))
    cents = F.coalesce("cents", none) + F.coalesce("cents0", none)
    totals = [F.max(F.when(F.col("back") == 0, F.coalesce("paid", "paid0"))).alias("previous")]
    for hours in (0, *SPANS.values()):
        totals.append(F.max(F.when(F.col("back") == hours, n)).alias(f"n_{hours}"))
        totals.append(F.max(F.when(F.col("back") == hours, cents)).alias(f"cents_{hours}"))
    return running.groupBy("customer_id", "timestamp").agg(*totals)


def _features_of_busy_customers(known: DataFrame) -> DataFrame:
    """History features from :func:`earlier_totals`, for customers with too many payments for one task."""
    instants = known.groupBy("customer_id", "timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount_eur").cast(MONEY)).alias("cents")
    )
    first = known.groupBy("customer_id", "merchant").agg(F.min("timestamp").alias("first_here"))
    spans = []
    for name, hours in SPANS.items():
        spans.append((F.col("n_0") - F.col(f"n_{hours}")).alias(f"payments_{name}"))
        spans.append((F.col("cents_0") - F.col(f"cents_{hours}")).cast("double").alias(f"spend_{name}_eur"))
    gap = (ntz_epoch_micros(F.col("timestamp")) - ntz_epoch_micros(F.col("previous"))) / F.lit(1_000_000)
    return (
        known.join(earlier_totals(instants), ["customer_id", "timestamp"], "left")
        .join(first, ["customer_id", "merchant"], "left")
        .select(*_PAYMENT, *spans, gap.alias("seconds_since_previous"), (F.col("first_here") == F.col("timestamp")).alias("new_merchant"))
    )


def _features_by_customer(known: DataFrame) -> DataFrame:
    """History features from running totals over each customer's payments, all of a customer in one task."""
    none = F.lit(0).cast(MONEY)
    own = Window.partitionBy("customer_id").orderBy("at")

    def earlier(hours: int):
        """All payments more than ``hours`` before this one."""
        return own.rangeBetween(Window.unboundedPreceding, -hours * MICROS_PER_HOUR - 1)

    totals = [F.max("at").over(earlier(0)).alias("previous")]
    for hours in (0, *SPANS.values()):
        totals.append(F.count(F.lit(1)).over(earlier(hours)).alias(f"n_{hours}"))
        totals.append(F.coalesce(F.sum(F.col("amount_eur").cast(MONEY)).over(earlier(hours)), none).alias(f"cents_{hours}"))
    first = F.min("at").over(Window.partitionBy("customer_id", "merchant"))
    running = known.withColumn("at", ntz_epoch_micros(F.col("timestamp"))).select(*_PAYMENT, "at", *totals, first.alias("first_here"))
    spans = []
    for name, hours in SPANS.items():
        spans.append((F.col("n_0") - F.col(f"n_{hours}")).alias(f"payments_{name}"))
        spans.append((F.col("cents_0") - F.col(f"cents_{hours}")).cast("double").alias(f"spend_{name}_eur"))
    gap = (F.col("at") - F.col("previous")) / F.lit(1_000_000)
    return running.select(*_PAYMENT, *spans, gap.alias("seconds_since_previous"), (F.col("first_here") == F.col("at")).alias("new_merchant"))


def payment_history_features(processed: DataFrame, busy: int = BUSY_PAYMENTS) -> DataFrame:
    """Each payment with counts, spend and gaps over its customer's strictly earlier payments.

    Payments at the same time don't see each other, and later payments never change a row. Without a
    customer or a time the features are NULL, and the payment is nobody's earlier payment. Customers with more than
    ``busy`` payments are spread over many tasks.
    """
    rows = materialize(processed.select(*_PAYMENT, "merchant"))
    dated = F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull()
    known = rows.where(dated)
    many = materialize(known.groupBy("customer_id").count().where(F.col("count") > busy).select("customer_id"))
    if many.isEmpty():
        features = _features_by_customer(known)
    else:
        many = F.broadcast(many)
        features = _features_by_customer(known.join(many, "customer_id", "left_anti"))
        features = features.unionByName(_features_of_busy_customers(materialize(known.join(many, "customer_id", "left_semi"))))
    return features.unionByName(rows.where(~dated).drop("merchant"), allowMissingColumns=True)


def month_close_restatement(delivered: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per month of payment: count and revenue as known when the month closed (UTC), and as known now.

    A record counts from its earliest delivery; sending it again restates nothing.
    """
    records = delivered.groupBy(*BUSINESS_COLUMNS).agg(F.min("ingested_at").alias("arrival"))
    records = cleaning.keep_positive(cleaning.keep_currencies(records, rules)).where(F.col("timestamp").isNotNull())
    month = F.trunc(F.to_date("timestamp"), "month")
    close = F.unix_date(F.add_months(month, 1)).cast("long") * SECONDS_PER_DAY
    cents = cleaning.feature_columns(rules)["amount_eur"].cast(MONEY)
    in_time = F.unix_seconds("arrival") < close
    months = records.select(month.alias("month"), cents.alias("cents"), in_time.alias("in_time")).groupBy("month").agg(
        F.count_if("in_time").alias("closed_transactions"),
        F.coalesce(F.sum(F.when(F.col("in_time"), F.col("cents"))), F.lit(0).cast(MONEY)).alias("closed"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("cents").alias("total"),
    )
    return months.select(
        "month",
        "closed_transactions",
        F.col("closed").cast("double").alias("closed_revenue_eur"),
        "transactions",
        F.col("total").cast("double").alias("total_revenue_eur"),
        (F.col("total") - F.col("closed")).cast("double").alias("restated_eur"),
    )


PAYMENT_HISTORY_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS id, * FROM ({PROCESSED_SQL})),
h AS (
  SELECT a.id, count(b.id) FILTER (b."timestamp" >= a."timestamp" - INTERVAL 24 HOURS) AS n1,
         sum(CAST(b.amount_eur AS DECIMAL(20,2))) FILTER (b."timestamp" >= a."timestamp" - INTERVAL 24 HOURS) AS s1,
         count(b.id) FILTER (b."timestamp" >= a."timestamp" - INTERVAL 720 HOURS) AS n30,
         sum(CAST(b.amount_eur AS DECIMAL(20,2))) FILTER (b."timestamp" >= a."timestamp" - INTERVAL 720 HOURS) AS s30,
         max(b."timestamp") AS previous, count(b.id) FILTER (b.merchant = a.merchant) = 0 AS new_merchant
  FROM p a LEFT JOIN p b ON a.customer_id = b.customer_id AND b."timestamp" < a."timestamp"
  WHERE a.customer_id IS NOT NULL AND a."timestamp" IS NOT NULL GROUP BY a.id
)
SELECT transaction_id, customer_id, "timestamp", amount_eur, n1 AS payments_24h,
       CASE WHEN h.id IS NOT NULL THEN CAST(coalesce(s1, 0) AS DOUBLE) END AS spend_24h_eur, n30 AS payments_30d,
       CASE WHEN h.id IS NOT NULL THEN CAST(coalesce(s30, 0) AS DOUBLE) END AS spend_30d_eur,
       (epoch_us("timestamp") - epoch_us(previous)) / 1e6 AS seconds_since_previous, new_merchant
FROM p LEFT JOIN h USING (id)
"""

MONTH_CLOSE_RESTATEMENT_SQL = """
WITH r AS (
  SELECT transaction_id, customer_id, "timestamp", merchant, amount, currency, payment_method, country, device, category,
         min(ingested_at) AS arrival
  FROM payment_raw GROUP BY ALL
),
p AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, CAST({eur} AS DECIMAL(20,2)) AS eur,
         epoch_us(arrival) < epoch_us(date_trunc('month', "timestamp") + INTERVAL 1 MONTH) AS in_time
  FROM r WHERE currency IN ('EUR', 'USD', 'INR') AND isfinite(amount) AND amount > 0 AND "timestamp" IS NOT NULL
)
SELECT month, count(*) FILTER (in_time) AS closed_transactions, CAST(coalesce(sum(eur) FILTER (in_time), 0) AS DOUBLE) AS closed_revenue_eur,
       count(*) AS transactions, CAST(sum(eur) AS DOUBLE) AS total_revenue_eur,
       CAST(sum(eur) - coalesce(sum(eur) FILTER (in_time), 0) AS DOUBLE) AS restated_eur
FROM p GROUP BY month
""".format(eur=cleaning.cents_sql(f"amount * ({cleaning.RATE_SQL})"))
