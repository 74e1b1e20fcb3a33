"""Grouped summaries of the processed table.

Every summary is one hash aggregation over a few columns of the processed
table: partial aggregation runs before the shuffle, so a hot key (one customer
or merchant holding a large share of rows) costs one partial row per task, not
one skewed task. Totals are exact decimal sums of the cent amounts, returned as
doubles; means divide that double total by the row count.
"""

import re
import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylake.functions import calendar
from paylake.functions.money import MONEY, as_money
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.operators.ranking import number_rows
from paylake.rules import DEFAULT_RULES, Rules
from paylake.sources.storage import materialize

COUNT = "transactions"
REVENUE = "total_revenue_eur"
MEAN = "average_transaction_eur"
LARGEST = "largest_transaction_eur"

_EXACT = "_exact_total"


def summarize(
    df: DataFrame,
    keys,
    *,
    total_name: str = REVENUE,
    with_mean: bool = True,
    with_largest: bool = False,
    keep_exact: bool = False,
    amount: str = "amount_eur",
) -> DataFrame:
    """Count, exact total, mean and optionally the largest amount per group.

    A NULL key forms its own group. With ``keep_exact`` the decimal total is
    kept in a column ``_exact_total`` for exact reconciliation downstream.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    aggs = [F.count(F.lit(1)).alias(COUNT), F.sum(F.col(amount).cast(MONEY)).alias(_EXACT)]
    if with_largest:
        aggs.append(F.max(amount).alias(LARGEST))
    out = df.groupBy(*keys).agg(*aggs).withColumn(total_name, as_money(F.col(_EXACT)))
    cols = [*keys, COUNT, total_name]
    if with_mean:
        out = out.withColumn(MEAN, F.col(total_name) / F.col(COUNT))
        cols.append(MEAN)
    if with_largest:
        cols.append(LARGEST)
    if keep_exact:
        cols.append(_EXACT)
    return out.select(*cols)


def order_by_measure(df: DataFrame, measure: str, keys) -> DataFrame:
    """Sort descending by ``measure``, ties by the keys ascending with NULL last."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.orderBy(F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def measure_order(measure: str, keys) -> list:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return [F.col(measure).desc(), *[F.col(k).asc_nulls_last() for k in keys]]


def merchant_summary(processed: DataFrame) -> DataFrame:
    """Count, total, mean and largest euro payment per merchant, highest revenue first."""
    s = summarize(processed, "merchant", with_largest=True)
    return order_by_measure(s, REVENUE, "merchant")


def category_summary(processed: DataFrame) -> DataFrame:
    """Count, total, mean and largest euro payment per category, highest revenue first."""
    s = summarize(processed, "category", with_largest=True)
    return order_by_measure(s, REVENUE, "category")


def country_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per payer country, highest revenue first."""
    return order_by_measure(summarize(processed, "country"), REVENUE, "country")


def payment_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per payment method (invalid methods included), most payments first."""
    return order_by_measure(summarize(processed, "payment_method"), COUNT, "payment_method")


def time_order() -> list:
    """Chronological order of weekday-hour slots: day number, then hour with NULL first."""
    return [F.col("day_number").asc(), F.col("hour").asc_nulls_first(), F.col("day_of_week").asc()]


def time_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per (weekday, weekend flag, hour), Monday 00 first."""
    s = summarize(processed, ["day_of_week", "is_weekend", "hour"])
    s = s.withColumn("day_number", calendar.day_number(F.col("day_of_week")))
    return s.orderBy(*time_order())


def customer_totals(processed: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Count, total spend, mean and largest payment per customer (NULL is one customer)."""
    return summarize(
        processed, "customer_id", total_name="total_spent_eur", with_largest=True, keep_exact=keep_exact
    )


def top_k(df: DataFrame, measure: str, keys, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties break on the keys, NULL last.

    Planned as a per-partition top-k merged in one task (``TakeOrderedAndProject``),
    so it never sorts the whole input.
    """
    return order_by_measure(df, measure, keys).limit(int(k))


def customer_summary(processed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The top customers by euro spend (1,000 by default), highest first."""
    return top_k(customer_totals(processed), "total_spent_eur", "customer_id", rules.top_customers)


def customer_summary_all(processed: DataFrame) -> DataFrame:
    """Euro spend per customer for every customer."""
    return customer_totals(processed)


def hourly_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per hour of day; rows without a timestamp form the NULL hour."""
    return summarize(processed, "hour")


def daily_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per weekday with its chronological number."""
    s = summarize(processed, "day_of_week")
    return s.withColumn("day_number", calendar.day_number(F.col("day_of_week")))


def weekend_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean on weekends versus weekdays."""
    return summarize(processed, "is_weekend")


def category_day_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per (category, weekday)."""
    return summarize(processed, ["category", "day_of_week"])


def device_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per device, highest revenue first."""
    return order_by_measure(summarize(processed, "device"), REVENUE, "device")


def flag_summary(processed: DataFrame) -> DataFrame:
    """Count, total and mean per combination of weekend, high-value and international flags."""
    return summarize(processed, ["is_weekend", "high_value", "international"])


def daily_merchant_revenue(processed: DataFrame) -> DataFrame:
    """Count and euro revenue per (event date, merchant)."""
    dated = processed.withColumn("event_date", calendar.event_date(F.col("timestamp")))
    return summarize(dated, ["event_date", "merchant"], with_mean=False)


DIMENSIONS = ("merchant", "category", "country", "payment_method")


def dimension_summaries(processed: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Per-value summaries of several columns from one scan, via grouping sets.

    One ``Expand`` feeds a single partial aggregation, so the processed table is
    read once for all dimensions; ``grouping_id`` tells a NULL value apart from a
    column that is not grouped in that set.
    """
    dims = list(dimensions)
    grouped = processed.groupingSets([[d] for d in dims], *dims).agg(
        F.count(F.lit(1)).alias(COUNT),
        F.sum(F.col("amount_eur").cast(MONEY)).alias(_EXACT),
        F.grouping_id(*dims).alias("_gid"),
    )
    n = len(dims)
    dim_name = None
    value = None
    for i, d in enumerate(dims):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        cond = F.col("_gid") == F.lit(gid)
        dim_name = F.when(cond, F.lit(d)) if dim_name is None else dim_name.when(cond, F.lit(d))
        value = F.when(cond, F.col(d)) if value is None else value.when(cond, F.col(d))
    total = as_money(F.col(_EXACT))
    return grouped.select(
        dim_name.alias("dimension"),
        value.cast("string").alias("value"),
        F.col(COUNT),
        total.alias(REVENUE),
        (total / F.col(COUNT)).alias(MEAN),
    )


def merchant_revenue_share(processed: DataFrame) -> DataFrame:
    """Each merchant's exact revenue, its share of all revenue and its rank (ties share a rank)."""
    s = summarize(processed, "merchant", with_mean=False, keep_exact=True)
    placed = number_rows(s, [F.col(_EXACT).desc()])
    grand = placed.agg(F.sum(_EXACT).cast("double").alias("total")).first()["total"]
    first_of_ties = F.min("position").over(Window.partitionBy(_EXACT))
    return placed.select(
        "merchant",
        F.col(REVENUE),
        (F.col(_EXACT).cast("double") / F.lit(grand)).alias("revenue_share"),
        first_of_ties.cast("int").alias("revenue_rank"),
    )


def sort_by_measure(summary: DataFrame, measure: str = REVENUE, key: str = "merchant") -> DataFrame:
    """Positions 1..n of a summary sorted by ``measure`` descending, ties by key with NULL last."""
    placed = number_rows(summary.select(key, measure), measure_order(measure, key))
    return placed.select(F.col("position").cast("int").alias("position"), key, measure)


_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def fold_name(name: str | None) -> str | None:
    """A name without differences of case, blanks and composed characters; accents and punctuation stay."""
    if name is None:
        return None
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", name.upper().lower())).strip(" ")


def merchant_summary_normalised(processed: DataFrame) -> DataFrame:
    """Count, total, mean and largest euro payment per folded merchant name, highest revenue first.

    Spark has no Unicode normal forms, so names are folded in Python: once per spelling, after the
    payments have been added up.
    """
    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        return names.map(fold_name)

    spellings = summarize(processed, "merchant", with_mean=False, with_largest=True, keep_exact=True)
    merged = (
        spellings.withColumn("merchant", fold("merchant"))
        .groupBy("merchant")
        .agg(F.sum(COUNT).alias(COUNT), F.sum(_EXACT).cast("double").alias(REVENUE), F.max(LARGEST).alias(LARGEST))
    )
    mean = (F.col(REVENUE) / F.col(COUNT)).alias(MEAN)
    return order_by_measure(merged.select("merchant", COUNT, REVENUE, mean, LARGEST), REVENUE, "merchant")


def sort_chronological(time_rows: DataFrame) -> DataFrame:
    """Positions of weekday-hour slots in chronological order, Monday 00 first."""
    w = Window.orderBy(*time_order())
    return time_rows.select(
        F.row_number().over(w).cast("int").alias("position"),
        "day_number",
        "day_of_week",
        "hour",
        COUNT,
    )


def top_k_spenders(processed: DataFrame, k: int = 1000) -> DataFrame:
    """The k customers with the largest euro spend, with their 1-based position."""
    totals = summarize(processed, "customer_id", total_name="total_spent_eur", with_mean=False)
    top = top_k(totals, "total_spent_eur", "customer_id", k)
    w = Window.orderBy(*measure_order("total_spent_eur", "customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "customer_id", "total_spent_eur"
    )


RECONCILED = ("merchant_summary", "time_summary", "category_summary", "country_summary", "payment_summary")


class UnbalancedSummary(AssertionError):
    """A summary's counts or totals do not add up to the processed table's."""


def reconciliation(processed: DataFrame, published: dict[str, DataFrame]) -> DataFrame:
    """Per published summary: its transactions and revenue, and whether both match the processed table.

    ``published`` maps names to summaries as read back. Totals are compared in cents; beyond about
    4 * 10^13 euros the published doubles no longer hold every cent, and their rounding is allowed for.
    """
    def totals(df: DataFrame, name: str, count, revenue: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("summary"),
            F.coalesce(count, F.lit(0)).cast("long").alias(COUNT),
            F.coalesce(F.sum(F.col(revenue).cast(MONEY)), F.lit(0)).cast(MONEY).alias(_EXACT),
        )

    whole = totals(processed, "processed", F.count(F.lit(1)), "amount_eur").first()
    rows = reduce(DataFrame.unionByName, [totals(df, name, F.sum(COUNT), REVENUE) for name, df in published.items()])
    off = F.abs(F.col(_EXACT) - F.lit(whole[_EXACT])).cast("double")
    balanced = (F.col(COUNT) == F.lit(whole[COUNT])) & (off <= F.lit(float(whole[_EXACT]) * 2.0**-52))
    return rows.select("summary", COUNT, F.col(_EXACT).cast("double").alias(REVENUE), balanced.alias("balanced"))


def check_balanced(reconciled: DataFrame) -> DataFrame:
    """Raise :class:`UnbalancedSummary` unless every summary adds up; returns the checked rows."""
    checked = materialize(reconciled)
    bad = [r["summary"] for r in checked.where(~F.col("balanced")).select("summary").collect()]
    if bad:
        raise UnbalancedSummary(f"summaries do not add up to the processed table: {bad}")
    return checked


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``payment_raw``.
# ---------------------------------------------------------------------------


_TOTAL_SQL = "CAST(sum(CAST(amount_eur AS DECIMAL(20,2))) AS DOUBLE)"


def _summary_sql(keys: str, *, total: str = REVENUE, mean: bool = True, largest: bool = False,
                 extra: str = "", order: str = "") -> str:
    cols = [keys, "CAST(count(*) AS BIGINT) AS transactions", f"{_TOTAL_SQL} AS {total}"]
    if mean:
        cols.append(f"{_TOTAL_SQL} / count(*) AS {MEAN}")
    if largest:
        cols.append(f"max(amount_eur) AS {LARGEST}")
    if extra:
        cols.append(extra)
    tail = f" ORDER BY {order}" if order else ""
    return f"WITH processed AS ({PROCESSED_SQL}) SELECT {', '.join(cols)} FROM processed GROUP BY ALL{tail}"


_DAY_NUMBER_SQL = (
    "CASE day_of_week WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3 "
    "WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE 7 END"
)

MERCHANT_SUMMARY_SQL = _summary_sql(
    "merchant", largest=True, order="total_revenue_eur DESC, merchant ASC NULLS LAST"
)
CATEGORY_SUMMARY_SQL = _summary_sql(
    "category", largest=True, order="total_revenue_eur DESC, category ASC NULLS LAST"
)
COUNTRY_SUMMARY_SQL = _summary_sql("country", order="total_revenue_eur DESC, country ASC NULLS LAST")
PAYMENT_SUMMARY_SQL = _summary_sql(
    "payment_method", order="transactions DESC, payment_method ASC NULLS LAST"
)
TIME_SUMMARY_SQL = _summary_sql(
    "day_of_week, is_weekend, hour",
    extra=f"{_DAY_NUMBER_SQL} AS day_number",
    order="day_number, hour NULLS FIRST, day_of_week",
)
CUSTOMER_SUMMARY_ALL_SQL = _summary_sql("customer_id", total="total_spent_eur", largest=True)
CUSTOMER_SUMMARY_SQL = (
    CUSTOMER_SUMMARY_ALL_SQL + " ORDER BY total_spent_eur DESC, customer_id ASC NULLS LAST LIMIT 1000"
)
HOURLY_SUMMARY_SQL = _summary_sql("hour")
DAILY_SUMMARY_SQL = _summary_sql("day_of_week", extra=f"{_DAY_NUMBER_SQL} AS day_number")
WEEKEND_SUMMARY_SQL = _summary_sql("is_weekend")
CATEGORY_DAY_SUMMARY_SQL = _summary_sql("category, day_of_week")
DEVICE_SUMMARY_SQL = _summary_sql("device", order="total_revenue_eur DESC, device ASC NULLS LAST")
FLAG_SUMMARY_SQL = _summary_sql("is_weekend, high_value, international")
DAILY_MERCHANT_REVENUE_SQL = (
    f"WITH processed AS ({PROCESSED_SQL}) SELECT CAST(\"timestamp\" AS DATE) AS event_date, merchant, "
    f"CAST(count(*) AS BIGINT) AS transactions, {_TOTAL_SQL} AS total_revenue_eur FROM processed GROUP BY ALL"
)

DIMENSION_SUMMARIES_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
long AS (
  SELECT 'merchant' AS dimension, merchant AS value, amount_eur FROM processed
  UNION ALL SELECT 'category', category, amount_eur FROM processed
  UNION ALL SELECT 'country', country, amount_eur FROM processed
  UNION ALL SELECT 'payment_method', payment_method, amount_eur FROM processed
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS transactions, {_TOTAL_SQL} AS total_revenue_eur,
       {_TOTAL_SQL} / count(*) AS average_transaction_eur
FROM long GROUP BY dimension, value
"""

MERCHANT_REVENUE_SHARE_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
m AS (SELECT merchant, sum(CAST(amount_eur AS DECIMAL(20,2))) AS t FROM processed GROUP BY merchant)
SELECT merchant, CAST(t AS DOUBLE) AS total_revenue_eur,
       CAST(t AS DOUBLE) / CAST(sum(t) OVER () AS DOUBLE) AS revenue_share,
       CAST(rank() OVER (ORDER BY t DESC) AS INTEGER) AS revenue_rank
FROM m
"""

SORT_BY_MEASURE_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
m AS (SELECT merchant, {_TOTAL_SQL} AS total_revenue_eur FROM processed GROUP BY merchant)
SELECT CAST(row_number() OVER (ORDER BY total_revenue_eur DESC, merchant ASC NULLS LAST) AS INTEGER) AS position,
       merchant, total_revenue_eur
FROM m
"""

SORT_CHRONOLOGICAL_SQL = f"""
WITH t AS ({TIME_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY day_number, hour NULLS FIRST, day_of_week) AS INTEGER) AS position,
       day_number, day_of_week, hour, transactions
FROM t
"""

TOP_K_SPENDERS_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
c AS (SELECT customer_id, {_TOTAL_SQL} AS total_spent_eur FROM processed GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY total_spent_eur DESC, customer_id ASC NULLS LAST) AS INTEGER) AS position,
       customer_id, total_spent_eur
FROM c ORDER BY position LIMIT 1000
"""

SUMMARY_RECONCILIATION_SQL = f"""
WITH processed AS ({PROCESSED_SQL}),
whole AS (SELECT count(*) AS n, sum(CAST(amount_eur AS DECIMAL(20,2))) AS t FROM processed),
parts AS (
  SELECT 'merchant_summary' AS summary, count(*) AS n, sum(CAST(amount_eur AS DECIMAL(20,2))) AS t FROM processed
  UNION ALL SELECT 'time_summary', count(*), sum(CAST(amount_eur AS DECIMAL(20,2))) FROM processed
  UNION ALL SELECT 'category_summary', count(*), sum(CAST(amount_eur AS DECIMAL(20,2))) FROM processed
  UNION ALL SELECT 'country_summary', count(*), sum(CAST(amount_eur AS DECIMAL(20,2))) FROM processed
  UNION ALL SELECT 'payment_summary', count(*), sum(CAST(amount_eur AS DECIMAL(20,2))) FROM processed
)
SELECT summary, CAST(parts.n AS BIGINT) AS transactions, CAST(coalesce(parts.t, 0) AS DOUBLE) AS total_revenue_eur,
       true AS balanced
FROM parts
"""
