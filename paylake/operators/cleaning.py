"""Cleaning and enrichment: raw payment records to the processed table.

The steps run in this order: whole-record dedup, currency
allow-list, positive-amount filter, merchant fill, then the derived columns.
The two filters are row-wise predicates over the deduplicated columns, so
Catalyst moves them below the dedup aggregate and into the Parquet scan. The
dedup deals the records to tasks of bounded size and compares them there: nearly
all records are different, so combining them before the shuffle would only hold
a whole file split of them in memory.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions import calendar, flags, money
from paylake.functions.hashing import record_key as _record_key
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import BUSINESS_COLUMNS, PROCESSED_COLUMNS


#: Different records that one task compares with each other.
ROWS_PER_TASK = 250_000


def business(df: DataFrame) -> DataFrame:
    """Only the ten business columns, in order."""
    return df.select(*BUSINESS_COLUMNS)


def equal_together(df: DataFrame, *columns: str, rows: int | None = None) -> DataFrame:
    """``df`` with rows that are equal in ``columns`` in one task, for grouping by them without another shuffle.

    There are as many tasks as its rows need (``rows``, counted if not given), so that a task's groups
    take the same memory however large the table or its files are.
    """
    rows = df.count() if rows is None else rows
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *columns)


def deduplicate(df: DataFrame) -> DataFrame:
    """One row of each set of rows equal in every column (NULL equals NULL, NaN equals NaN)."""
    return equal_together(df, *df.columns).distinct()


def valid_currency(currency: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True for an allow-listed code, compared exactly (case and blanks count); NULL for NULL.

    A plain ``IN`` predicate, so a filter on it is pushed into the Parquet scan.
    """
    return currency.isin(*rules.currencies)


def keep_currencies(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose currency is on the allow-list."""
    return df.where(valid_currency(F.col("currency"), rules))


def keep_positive(df: DataFrame, column: str = "amount") -> DataFrame:
    """Rows with a finite amount strictly above zero (drops NULL, zero, negatives, NaN, infinities)."""
    return df.where(flags.is_finite_positive(F.col(column)))


def fill_missing(df: DataFrame, column: str = "merchant", value: str = "Unknown") -> DataFrame:
    """Replace NULL in ``column`` by ``value``; rows that become identical stay separate."""
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def feature_columns(rules: Rules = DEFAULT_RULES) -> dict:
    """Derived columns of the processed table, in order."""
    amount_eur = money.to_eur(F.col("amount"), F.col("currency"), rules)
    return {
        "amount_eur": amount_eur,
        "hour": calendar.hour_of(F.col("timestamp")),
        "day_of_week": calendar.day_name(F.col("timestamp")),
        "is_weekend": calendar.falls_on(F.col("timestamp"), rules.weekend_days),
        "high_value": flags.is_high_value(amount_eur, rules.high_value_threshold),
        "international": flags.is_international(F.col("country"), rules.home_country),
    }


def enrich(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Append euro amount, hour, weekday name and the three flags."""
    return df.withColumns(feature_columns(rules)).select(*PROCESSED_COLUMNS)


def clean(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicated, validated rows with the merchant filled; the ten business columns."""
    return (
        business(raw)
        .transform(deduplicate)
        .transform(lambda d: keep_currencies(d, rules))
        .transform(keep_positive)
        .transform(lambda d: fill_missing(d, "merchant", rules.merchant_placeholder))
    )


def process(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The processed table: cleaned rows with euro amount, calendar parts and flags."""
    return enrich(clean(raw, rules), rules)


def process_rows(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validation, fill and enrichment without dedup, for rows already made unique."""
    return (
        business(rows)
        .transform(lambda d: keep_currencies(d, rules))
        .transform(keep_positive)
        .transform(lambda d: fill_missing(d, "merchant", rules.merchant_placeholder))
        .transform(lambda d: enrich(d, rules))
    )


def record_key() -> Column:
    """Fixed-size key of the ten business columns; equal records share it."""
    amount = F.col("amount")
    canonical = {c: F.col(c) for c in BUSINESS_COLUMNS}
    canonical["timestamp"] = F.col("timestamp").cast("string")
    canonical["amount"] = F.when(amount == F.lit(0.0), F.lit(0.0)).otherwise(amount)
    return _record_key(canonical)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``payment_raw``, used by the tests
# to check these operators independently of Spark.
# ---------------------------------------------------------------------------


def cents_sql(x: str) -> str:
    """DuckDB text rounding a double half up to cents the way Spark's ``round`` does."""
    return f"CAST(round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)"


RATE_SQL = (
    "CASE currency WHEN 'EUR' THEN CAST(1.0 AS DOUBLE) WHEN 'USD' THEN CAST(0.86 AS DOUBLE) "
    "WHEN 'INR' THEN CAST(0.01 AS DOUBLE) END"
)

EUR_AMOUNT_SQL = (
    f"CASE WHEN isfinite(amount * {RATE_SQL}) THEN {cents_sql('amount * ' + RATE_SQL)} "
    f"ELSE amount * {RATE_SQL} END"
)

RAW_ROWS_SQL = (
    'SELECT transaction_id, customer_id, "timestamp", merchant, amount, currency, '
    "payment_method, country, device, category FROM payment_raw"
)

DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM ({RAW_ROWS_SQL}) raw_rows"

VALID_CURRENCY_SQL = f"SELECT * FROM ({RAW_ROWS_SQL}) r WHERE currency IN ('EUR', 'USD', 'INR')"

POSITIVE_AMOUNT_SQL = f"SELECT * FROM ({RAW_ROWS_SQL}) r WHERE amount > 0 AND isfinite(amount)"

FILLED_MERCHANT_SQL = (
    "SELECT transaction_id, customer_id, \"timestamp\", coalesce(merchant, 'Unknown') AS merchant, "
    f"amount, currency, payment_method, country, device, category FROM ({RAW_ROWS_SQL}) r"
)

PROCESSED_SQL = f"""
SELECT transaction_id, customer_id, "timestamp", coalesce(merchant, 'Unknown') AS merchant, amount,
       currency, payment_method, country, device, category,
       {EUR_AMOUNT_SQL} AS amount_eur,
       CAST(hour("timestamp") AS INTEGER) AS hour,
       dayname("timestamp") AS day_of_week,
       coalesce(dayofweek("timestamp") IN (0, 6), false) AS is_weekend,
       coalesce({EUR_AMOUNT_SQL} > 500, false) AS high_value,
       coalesce(country <> 'Netherlands', false) AS international
FROM ({DISTINCT_ROWS_SQL}) d
WHERE currency IN ('EUR', 'USD', 'INR') AND amount > 0 AND isfinite(amount)
"""

CONVERT_TO_EUR_SQL = f"SELECT transaction_id, amount, currency, {EUR_AMOUNT_SQL} AS amount_eur FROM payment_raw"

HOUR_OF_DAY_SQL = 'SELECT transaction_id, "timestamp", CAST(hour("timestamp") AS INTEGER) AS hour FROM payment_raw'

DAY_OF_WEEK_NAME_SQL = 'SELECT transaction_id, "timestamp", dayname("timestamp") AS day_of_week FROM payment_raw'

FLAG_WEEKEND_SQL = (
    'SELECT transaction_id, "timestamp", coalesce(dayofweek("timestamp") IN (0, 6), false) AS is_weekend '
    "FROM payment_raw"
)

FLAG_HIGH_VALUE_SQL = (
    f"SELECT transaction_id, {EUR_AMOUNT_SQL} AS amount_eur, "
    f"coalesce({EUR_AMOUNT_SQL} > 500 AND NOT isnan({EUR_AMOUNT_SQL}), false) AS high_value FROM payment_raw"
)

FLAG_INTERNATIONAL_SQL = (
    "SELECT transaction_id, country, coalesce(country <> 'Netherlands', false) AS international FROM payment_raw"
)

DAY_NUMBER_SQL = """
SELECT transaction_id, dayname("timestamp") AS day_of_week,
       CASE dayname("timestamp") WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
            WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6 ELSE 7 END AS day_number
FROM payment_raw
"""
