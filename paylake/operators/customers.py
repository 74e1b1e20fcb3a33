"""Per-customer views of the processed table: activity span, running spend and RFM scores.

One customer may hold a large share of all payments, so no operator here puts
all of a customer's rows into one task: aggregates combine map-side, and the
running spend is computed per (customer, hour) slice with a per-customer offset
taken from a small table of slice totals.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions.calendar import event_date
from paylake.functions.money import MONEY
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.operators.ranking import count_below_above, range_cuts, ranges_for
from paylake.sources.storage import materialize

SCORE_LEVELS = 5


def first_last_purchase(processed: DataFrame) -> DataFrame:
    """First and last purchase time, active days and row count per customer (NULL is one customer)."""
    return processed.groupBy("customer_id").agg(
        F.min("timestamp").alias("first_purchase"),
        F.max("timestamp").alias("last_purchase"),
        F.count_distinct(event_date(F.col("timestamp"))).alias("active_days"),
        F.count(F.lit(1)).alias("transactions"),
    )


def running_spend(processed: DataFrame) -> DataFrame:
    """Each payment with its customer's running euro spend and payment number up to its time.

    Rows with equal timestamps include each other, and NULL timestamps come
    first. The work never puts one customer, or one busy hour of a customer,
    into a single task:

    1. payments fold to one row per (customer, timestamp) with count and exact
       total (map-side combine absorbs repeated instants);
    2. those keys are range-partitioned on (customer, timestamp), so every task
       holds a similar number of them however they spread over customers, and
       the range ids are pinned by writing the keys to the checkpoint folder;
    3. running values are computed within each (customer, range) and shifted
       by the totals of the customer's earlier ranges, a table of at most
       (number of ranges) rows per customer;
    4. the values are joined back to the payments on (customer, timestamp).
    """
    rows = materialize(processed.select("transaction_id", "customer_id", "timestamp", "amount_eur"))
    instants = rows.groupBy("customer_id", "timestamp").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("amount_eur").cast(MONEY)).alias("_t")
    )
    ranged = materialize(
        instants.repartitionByRange(
            F.col("customer_id").asc_nulls_first(), F.col("timestamp").asc_nulls_first()
        ).withColumn("_range", F.spark_partition_id())
    )
    upto = Window.partitionBy("customer_id", "_range").orderBy(F.col("timestamp").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.select(
        "customer_id",
        "timestamp",
        "_range",
        F.sum("_n").over(upto).alias("_ln"),
        F.sum("_t").over(upto).alias("_lt"),
    )
    per_range = ranged.groupBy("customer_id", "_range").agg(F.sum("_n").alias("_rn"), F.sum("_t").alias("_rt"))
    earlier = Window.partitionBy("customer_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        F.col("customer_id").alias("_c"),
        F.col("_range").alias("_r"),
        F.coalesce(F.sum("_rn").over(earlier), F.lit(0)).alias("_n0"),
        F.coalesce(F.sum("_rt").over(earlier), F.lit(0)).alias("_t0"),
    )
    running = local.join(
        offsets, local["customer_id"].eqNullSafe(offsets["_c"]) & (local["_range"] == offsets["_r"])
    ).select(
        F.col("customer_id").alias("_cid"),
        F.col("timestamp").alias("_ts"),
        (F.col("_n0") + F.col("_ln")).cast("long").alias("txn_number"),
        (F.col("_t0") + F.col("_lt")).cast("double").alias("running_spend_eur"),
    )
    joined = rows.join(
        running, rows["customer_id"].eqNullSafe(running["_cid"]) & rows["timestamp"].eqNullSafe(running["_ts"])
    )
    return joined.select(
        "transaction_id", "customer_id", "timestamp", "amount_eur", "running_spend_eur", "txn_number"
    )


def rfm_segments(processed: DataFrame, as_of: date = date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and monetary value per known customer with 1-5 scores.

    ``r_score = 1 + floor(5 * customers with a larger recency / n)`` (a NULL
    recency counts as largest); f and m scores count customers with a smaller
    value. Equal values get equal scores.
    """
    per = (
        processed.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("timestamp").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(F.col("amount_eur").cast(MONEY)).alias("_money"),
        )
        .select(
            "customer_id",
            F.datediff(F.lit(as_of), F.to_date("_last")).cast("int").alias("recency_days"),
            "frequency",
            F.col("_money").cast("double").alias("monetary"),
            F.col("_money"),
        )
    )
    # The per-customer table feeds several passes (counts, quantile cuts, ranks);
    # writing it once to the shared checkpoint folder keeps the dedup shuffle
    # of the processed table from running again for each of them.
    per = materialize(per)
    sizes = per.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("recency_days").isNull()).alias("nulls")).first()
    n, nulls = int(sizes["n"]), int(sizes["nulls"])
    if n == 0:
        return per.select(
            "customer_id", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(s) for s in ("r_score", "f_score", "m_score")],
        )
    cuts = range_cuts(per, ["recency_days", "frequency", "_money"], ranges_for(n))
    rec = count_below_above(per, "recency_days", splits=cuts["recency_days"]).select(
        "recency_days", F.col("n_above").alias("_r_above")
    )
    freq = count_below_above(per, "frequency", splits=cuts["frequency"]).select(
        "frequency", F.col("n_below").alias("_f_below")
    )
    mon = count_below_above(per, "_money", splits=cuts["_money"]).select("_money", F.col("n_below").alias("_m_below"))

    def score(count_col):
        return (F.lit(1) + F.floor(F.lit(SCORE_LEVELS) * count_col / F.lit(n))).cast("int")

    out = per.join(rec, "recency_days", "left").join(freq, "frequency", "left").join(mon, "_money", "left")
    # Customers without a timestamp count as having the largest recency.
    r_larger = F.when(F.col("recency_days").isNull(), F.lit(0)).otherwise(F.col("_r_above") + F.lit(nulls))
    return out.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score(r_larger).alias("r_score"),
        score(F.col("_f_below")).alias("f_score"),
        score(F.col("_m_below")).alias("m_score"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``payment_raw``.
# ---------------------------------------------------------------------------

FIRST_LAST_PURCHASE_SQL = f"""
WITH processed AS ({PROCESSED_SQL})
SELECT customer_id, min("timestamp") AS first_purchase, max("timestamp") AS last_purchase,
       CAST(count(DISTINCT CAST("timestamp" AS DATE)) AS BIGINT) AS active_days,
       CAST(count(*) AS BIGINT) AS transactions
FROM processed GROUP BY customer_id
"""

RUNNING_SPEND_SQL = f"""
WITH processed AS ({PROCESSED_SQL})
SELECT transaction_id, customer_id, "timestamp", amount_eur,
       CAST(sum(CAST(amount_eur AS DECIMAL(20,2))) OVER w AS DOUBLE) AS running_spend_eur,
       CAST(count(*) OVER w AS BIGINT) AS txn_number
FROM processed
WINDOW w AS (PARTITION BY customer_id ORDER BY "timestamp" ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RFM_SEGMENTS_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
per AS (
  SELECT customer_id, CAST(DATE '2026-01-01' - CAST(max("timestamp") AS DATE) AS INTEGER) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, sum(CAST(amount_eur AS DECIMAL(20,2))) AS m
  FROM processed WHERE customer_id IS NOT NULL GROUP BY customer_id
),
n AS (SELECT count(*) AS n FROM per)
SELECT p.customer_id, p.recency_days, p.frequency, CAST(p.m AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (SELECT count(*) FROM per q
            WHERE p.recency_days IS NOT NULL AND (q.recency_days IS NULL OR q.recency_days > p.recency_days))
            / (SELECT n FROM n)) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.frequency < p.frequency) / (SELECT n FROM n))
            AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (SELECT count(*) FROM per q WHERE q.m < p.m) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM per p
"""


def retention_cohorts(processed: DataFrame) -> DataFrame:
    """Customers active in each month, by the month of their first purchase (cohort).

    One row per (cohort_month, activity_month) with ``months_since`` and the
    number of distinct known customers of the cohort active that month. The
    per-customer months are distinct (customer, month) pairs, so a customer
    with many payments counts once per month and costs one row per month.
    """
    active = (
        processed.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("customer_id", F.trunc(event_date(F.col("timestamp")), "month").alias("activity_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_id").agg(F.min("activity_month").alias("cohort_month"))
    return (
        active.join(cohorts, "customer_id")
        .groupBy("cohort_month", "activity_month")
        .agg(F.count(F.lit(1)).alias("customers"))
        .withColumn("months_since", F.months_between("activity_month", "cohort_month").cast("int"))
        .select("cohort_month", "activity_month", "months_since", "customers")
    )


RETENTION_COHORTS_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', CAST("timestamp" AS DATE)) AS DATE) AS activity_month
  FROM processed WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL
),
cohorts AS (SELECT customer_id, min(activity_month) AS cohort_month FROM active GROUP BY customer_id)
SELECT c.cohort_month, a.activity_month, CAST(datediff('month', c.cohort_month, a.activity_month) AS INTEGER)
       AS months_since, CAST(count(*) AS BIGINT) AS customers
FROM active a JOIN cohorts c USING (customer_id)
GROUP BY c.cohort_month, a.activity_month
"""


def churn_flags(processed: DataFrame, quiet_days: int = 60) -> DataFrame:
    """Known customers whose last purchase lies more than ``quiet_days`` before the data's last day.

    Each customer's last purchase, payments and exact spend come from one grouped pass, which is stored;
    the data's last day is the latest of the last purchases.
    """
    known = processed.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())
    per = materialize(
        known.groupBy("customer_id").agg(
            F.max("timestamp").alias("last_purchase"),
            F.count(F.lit(1)).alias("transactions"),
            F.sum(F.col("amount_eur").cast(MONEY)).cast("double").alias("total_spent_eur"),
        )
    )
    end = per.agg(F.max(event_date(F.col("last_purchase"))).alias("d")).first()["d"]
    if end is None:
        return per.select(
            "customer_id", "last_purchase", F.lit(None).cast("int").alias("days_quiet"),
            "transactions", "total_spent_eur", F.lit(False).alias("churned"),
        )
    quiet = F.datediff(F.lit(end), F.to_date("last_purchase"))
    return per.select(
        "customer_id",
        "last_purchase",
        quiet.alias("days_quiet"),
        "transactions",
        "total_spent_eur",
        (quiet > F.lit(int(quiet_days))).alias("churned"),
    )


CHURN_FLAGS_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
known AS (SELECT * FROM processed WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL),
e AS (SELECT max(CAST("timestamp" AS DATE)) AS d FROM known)
SELECT customer_id, max("timestamp") AS last_purchase,
       CAST((SELECT d FROM e) - CAST(max("timestamp") AS DATE) AS INTEGER) AS days_quiet,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(CAST(amount_eur AS DECIMAL(20,2))) AS DOUBLE) AS total_spent_eur,
       (SELECT d FROM e) - CAST(max("timestamp") AS DATE) > 60 AS churned
FROM known GROUP BY customer_id
"""
