"""Daily reference rates: a clean calendar and an as-of conversion of payments.

The rate table is small and grows with days, not with payments. The calendar
is built per currency with a ``lead`` window over its kept rates (a few hundred
rows per currency per year), each rate then covering the days up to the next
one. Converting a payment is an equi-join on (currency, day); the calendar
side is small enough for Spark's size-checked broadcast, and payments after a
currency's last rate look up that last day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions.calendar import event_date
from paylake.functions.money import MONEY, convert_at, to_eur
from paylake.operators.cleaning import EUR_AMOUNT_SQL, PROCESSED_SQL, cents_sql


def kept_rates(fx: DataFrame) -> DataFrame:
    """One rate per (currency, rate_date): the latest published non-NULL rate."""
    return (
        fx.where(F.col("rate_to_eur").isNotNull())
        .groupBy("currency", "rate_date")
        .agg(F.max_by("rate_to_eur", "published_at").alias("rate_to_eur"))
    )


def daily_rate_calendar(fx: DataFrame) -> DataFrame:
    """One row per currency and day from its first to its last rate date, gaps filled forward."""
    kept = kept_rates(fx)
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    spans = kept.select(
        "currency",
        "rate_date",
        "rate_to_eur",
        F.coalesce(F.date_sub(following, 1), F.col("rate_date")).alias("_until"),
    )
    return spans.select(
        "currency",
        F.explode(F.sequence("rate_date", "_until")).alias("day"),
        "rate_to_eur",
        F.col("rate_date").alias("source_date"),
    ).withColumn("filled", F.col("day") != F.col("source_date"))


def convert_with_daily_rates(processed: DataFrame, fx: DataFrame) -> DataFrame:
    """Each processed payment converted at the latest rate on or before its date."""
    calendar = daily_rate_calendar(fx).select(
        F.col("currency").alias("_c"), F.col("day").alias("_day"), "rate_to_eur", F.col("source_date").alias("rate_date")
    )
    last_day = calendar.groupBy("_c").agg(F.max("_day").alias("_last"))
    rows = processed.select("transaction_id", "timestamp", "currency", "amount")
    day = event_date(F.col("timestamp"))
    # least() skips NULLs, so a payment without a time must stay without a lookup day.
    lookup = F.when(day.isNotNull(), F.least(day, F.col("_last")))
    rows = rows.join(last_day, rows["currency"] == last_day["_c"], "left").select(rows["*"], lookup.alias("_lookup"))
    out = rows.join(
        calendar, (rows["currency"] == calendar["_c"]) & (rows["_lookup"] == calendar["_day"]), "left"
    )
    return out.select(
        "transaction_id",
        "timestamp",
        "currency",
        "amount",
        "rate_date",
        "rate_to_eur",
        convert_at(F.col("amount"), F.col("rate_to_eur")).alias("amount_eur_daily"),
    )


FX_DAILY_RATE_CALENDAR_SQL = """
WITH kept AS (
  SELECT currency, rate_date, arg_max(rate_to_eur, published_at) AS rate_to_eur
  FROM fx_rates WHERE rate_to_eur IS NOT NULL GROUP BY currency, rate_date
),
bounds AS (SELECT currency, min(rate_date) AS lo, max(rate_date) AS hi FROM kept GROUP BY currency),
days AS (
  SELECT currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)
SELECT d.currency, d.day, k.rate_to_eur, k.rate_date AS source_date, k.rate_date <> d.day AS filled
FROM days d ASOF JOIN kept k ON d.currency = k.currency AND d.day >= k.rate_date
"""

CONVERT_WITH_DAILY_RATES_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
kept AS (
  SELECT currency, rate_date, arg_max(rate_to_eur, published_at) AS rate_to_eur
  FROM fx_rates WHERE rate_to_eur IS NOT NULL GROUP BY currency, rate_date
),
p AS (SELECT *, CAST("timestamp" AS DATE) AS d FROM processed)
SELECT p.transaction_id, p."timestamp", p.currency, p.amount, k.rate_date, k.rate_to_eur,
       {cents_sql('p.amount * k.rate_to_eur')} AS amount_eur_daily
FROM p ASOF LEFT JOIN kept k ON p.currency = k.currency AND p.d >= k.rate_date
"""


def fixed_rate_impact(processed: DataFrame, fx: DataFrame) -> DataFrame:
    """Per currency and month: euro totals at the fixed reference rates and at the daily published rates.

    Shows how far the fixed conversion drifts from the market rate. Both totals
    cover the same payments, those with a daily rate; the others are counted in
    ``without_daily_rate``. Month is that of the payment's wall-clock date
    (NULL for payments without a time).
    """
    rows = convert_with_daily_rates(processed, fx)
    has_rate = F.col("amount_eur_daily").isNotNull()
    fixed = to_eur(F.col("amount"), F.col("currency"))
    return (
        rows.select(
            "currency",
            F.trunc(event_date(F.col("timestamp")), "month").alias("month"),
            has_rate.alias("_has"),
            F.when(has_rate, fixed).cast(MONEY).alias("_fixed"),
            F.col("amount_eur_daily").cast(MONEY).alias("_daily"),
        )
        .groupBy("currency", "month")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count_if(~F.col("_has")).alias("without_daily_rate"),
            F.sum("_fixed").alias("_f"),
            F.sum("_daily").alias("_d"),
        )
        .select(
            "currency",
            "month",
            "payments",
            "without_daily_rate",
            F.col("_f").cast("double").alias("fixed_rate_eur"),
            F.col("_d").cast("double").alias("daily_rate_eur"),
            (F.col("_f") - F.col("_d")).cast("double").alias("difference_eur"),
        )
    )


FIXED_RATE_IMPACT_SQL = f"""
WITH c AS ({CONVERT_WITH_DAILY_RATES_SQL})
SELECT currency, CAST(date_trunc('month', CAST("timestamp" AS DATE)) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE amount_eur_daily IS NULL) AS BIGINT) AS without_daily_rate,
       CAST(sum(CAST(CASE WHEN amount_eur_daily IS NOT NULL THEN {EUR_AMOUNT_SQL} END AS DECIMAL(20,2))) AS DOUBLE)
         AS fixed_rate_eur,
       CAST(sum(CAST(amount_eur_daily AS DECIMAL(20,2))) AS DOUBLE) AS daily_rate_eur,
       CAST(sum(CAST(CASE WHEN amount_eur_daily IS NOT NULL THEN {EUR_AMOUNT_SQL} END AS DECIMAL(20,2)))
            - sum(CAST(amount_eur_daily AS DECIMAL(20,2))) AS DOUBLE) AS difference_eur
FROM c GROUP BY ALL
"""
