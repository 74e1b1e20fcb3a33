"""Data-quality audit of raw payment records.

All audit counts come from one scan and one shuffle: the raw rows are grouped
by the ten business columns, giving each distinct record with its copy count
``n``. Per-row checks are then counted weighted by ``n`` and the funnel counts
unweighted, in a single global aggregate. Checks compare exactly: 'xyz' is not
'XYZ' and NULL fails no equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylake.functions.calendar import MICROS_PER_HOUR, ntz_epoch_micros, utc_date
from paylake.functions.flags import is_finite_positive
from paylake.operators.cleaning import equal_together, valid_currency
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import BUSINESS_COLUMNS

AUDIT_COLUMNS = (
    "raw_rows",
    "missing_merchants",
    "missing_customers",
    "negative_amounts",
    "invalid_currencies",
    "invalid_payment_methods",
    "duplicate_rows",
)

FUNNEL_STAGES = ("raw", "deduplicated", "valid_currency", "positive_amount", "final")


def checks(rules: Rules = DEFAULT_RULES) -> dict:
    """Row-level defect tests, by audit column name."""
    return {
        "missing_merchants": F.col("merchant").isNull(),
        "missing_customers": F.col("customer_id").isNull(),
        "negative_amounts": F.coalesce(F.col("amount") < F.lit(0.0), F.lit(False)),
        "invalid_currencies": F.coalesce(F.col("currency") == F.lit(rules.bad_currency), F.lit(False)),
        "invalid_payment_methods": F.coalesce(
            F.col("payment_method") == F.lit(rules.bad_payment_method), F.lit(False)
        ),
    }


def _weighted(cond: Column, n: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("long")


def record_counts(raw: DataFrame, extra_keys=(), rows: int | None = None) -> DataFrame:
    """Distinct records (ten business columns plus ``extra_keys``) with their copy count ``n``; ``rows`` saves counting ``raw``."""
    keys = (*extra_keys, *BUSINESS_COLUMNS)
    return equal_together(raw, *keys, rows=rows).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def pass_aggregates(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Audit and funnel counts as aggregates over distinct records with copy count ``n``.

    Usable in ``agg`` or in ``observe`` (they hold no distinct aggregates).
    """
    n = F.col("n")
    currency_ok = valid_currency(F.col("currency"), rules)
    amount_ok = is_finite_positive(F.col("amount"))
    aggs = [F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("raw_rows")]
    aggs += [_weighted(cond, n).alias(name) for name, cond in checks(rules).items()]
    aggs += [
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if(currency_ok).alias("valid_currency"),
        F.count_if(currency_ok & amount_ok).alias("positive_amount"),
    ]
    return aggs


def quality_pass(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row with every audit count and every funnel count, from one scan of the raw rows."""
    return record_counts(raw).agg(*pass_aggregates(rules))


def audit_report(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All raw-data quality counts in one row."""
    return quality_pass(raw, rules).select(*AUDIT_COLUMNS)


def audit(raw: DataFrame, column: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One audit count as a one-row DataFrame, such as ``missing_merchants``.

    Single-check counts need no dedup, so they are a plain filtered count.
    """
    if column == "duplicate_rows":
        return count_duplicates(raw)
    cond = checks(rules)[column]
    return raw.agg(F.count_if(cond).cast("long").alias(column))


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Surplus copies: all rows minus distinct rows over the ten business columns."""
    counted = record_counts(raw)
    return counted.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def funnel_rows(counts: dict) -> list[tuple]:
    """(stage, rows) pairs from a dict of pass counts."""
    return [(stage, int(counts[src] or 0)) for stage, src in zip(FUNNEL_STAGES, _FUNNEL_SOURCES)]


def funnel_from(pass_row: DataFrame) -> DataFrame:
    """Stage and row count, one row per cleaning step, from :func:`quality_pass`'s row."""
    pairs = ", ".join(f"'{s}', `{c}`" for s, c in zip(FUNNEL_STAGES, _FUNNEL_SOURCES))
    return pass_row.selectExpr(f"stack({len(FUNNEL_STAGES)}, {pairs}) as (stage, rows)").select(
        "stage", F.col("rows").cast("long").alias("rows")
    )


# The final stage counts the processed table, whose rows are exactly those
# passing the amount filter: the merchant fill neither adds nor removes rows.
_FUNNEL_SOURCES = ("raw_rows", "deduplicated", "valid_currency", "positive_amount", "positive_amount")


def cleaning_funnel(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows left after each cleaning step, from raw rows to the processed table."""
    return funnel_from(quality_pass(raw, rules))


def audit_by_source_file(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Quality counts per delivered file; duplicates count only copies inside the same file."""
    keys = ("source_file", *BUSINESS_COLUMNS)
    counted = equal_together(raw, *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("ingested_at").alias("ingested_at")
    )
    n = F.col("n")
    aggs = [F.max("ingested_at").alias("ingested_at"), F.sum(n).cast("long").alias("raw_rows")]
    aggs += [_weighted(cond, n).alias(name) for name, cond in checks(rules).items()]
    aggs.append(F.sum(n - 1).cast("long").alias("duplicate_rows"))
    return counted.groupBy("source_file").agg(*aggs)


def conflicting_transaction_ids(raw: DataFrame) -> DataFrame:
    """Transaction ids carrying two or more different records after duplicate removal."""
    named = raw.where(F.col("transaction_id").isNotNull())
    versions = equal_together(named, *BUSINESS_COLUMNS).groupBy(*BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"),
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("n").cast("long").alias("raw_rows"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("versions") >= 2)
    )


def late_arrival_report(raw: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC arrival date: rows, rows arriving more than a day after their event, NULL times, longest delay.

    Event times are read as UTC; the delay is computed in microseconds so it
    does not depend on the session time zone.
    """
    delay_us = F.unix_micros(F.col("ingested_at")) - ntz_epoch_micros(F.col("timestamp"))
    limit_us = F.lit(int(late_after_hours * MICROS_PER_HOUR))
    return (
        raw.select(utc_date(F.col("ingested_at")).alias("arrival_date"), F.col("timestamp"), delay_us.alias("d"))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(F.col("d") > limit_us).alias("late_rows"),
            F.count_if(F.col("timestamp").isNull()).alias("null_timestamps"),
            (F.max("d") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a view ``payment_raw``.
# ---------------------------------------------------------------------------

_RAW = (
    'SELECT transaction_id, customer_id, "timestamp", merchant, amount, currency, payment_method, country, '
    "device, category FROM payment_raw"
)

AUDIT_MISSING_MERCHANTS_SQL = "SELECT CAST(count(*) FILTER (WHERE merchant IS NULL) AS BIGINT) AS missing_merchants FROM payment_raw"
AUDIT_MISSING_CUSTOMERS_SQL = "SELECT CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customers FROM payment_raw"
AUDIT_NEGATIVE_AMOUNTS_SQL = "SELECT CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts FROM payment_raw"
AUDIT_INVALID_CURRENCIES_SQL = "SELECT CAST(count(*) FILTER (WHERE currency = 'XYZ') AS BIGINT) AS invalid_currencies FROM payment_raw"
AUDIT_INVALID_PAYMENT_METHODS_SQL = (
    "SELECT CAST(count(*) FILTER (WHERE payment_method = 'Crypto Potato') AS BIGINT) AS invalid_payment_methods "
    "FROM payment_raw"
)
AUDIT_DUPLICATE_ROWS_SQL = (
    f"SELECT CAST((SELECT count(*) FROM ({_RAW}) a) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_RAW}) b) c) "
    "AS BIGINT) AS duplicate_rows"
)

AUDIT_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE merchant IS NULL) AS BIGINT) AS missing_merchants,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing_customers,
       CAST(count(*) FILTER (WHERE amount < 0) AS BIGINT) AS negative_amounts,
       CAST(count(*) FILTER (WHERE currency = 'XYZ') AS BIGINT) AS invalid_currencies,
       CAST(count(*) FILTER (WHERE payment_method = 'Crypto Potato') AS BIGINT) AS invalid_payment_methods,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ({_RAW}) b) c) AS BIGINT) AS duplicate_rows
FROM payment_raw
"""

CLEANING_FUNNEL_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM ({_RAW}) r),
c AS (SELECT * FROM d WHERE currency IN ('EUR', 'USD', 'INR')),
p AS (SELECT * FROM c WHERE amount > 0 AND isfinite(amount))
SELECT 'raw' AS stage, CAST((SELECT count(*) FROM payment_raw) AS BIGINT) AS rows
UNION ALL SELECT 'deduplicated', CAST((SELECT count(*) FROM d) AS BIGINT)
UNION ALL SELECT 'valid_currency', CAST((SELECT count(*) FROM c) AS BIGINT)
UNION ALL SELECT 'positive_amount', CAST((SELECT count(*) FROM p) AS BIGINT)
UNION ALL SELECT 'final', CAST((SELECT count(*) FROM p) AS BIGINT)
"""

AUDIT_BY_SOURCE_FILE_SQL = """
WITH per_file AS (
  SELECT source_file, max(ingested_at) AS ingested_at, count(*) AS raw_rows,
         count(*) FILTER (WHERE merchant IS NULL) AS missing_merchants,
         count(*) FILTER (WHERE customer_id IS NULL) AS missing_customers,
         count(*) FILTER (WHERE amount < 0) AS negative_amounts,
         count(*) FILTER (WHERE currency = 'XYZ') AS invalid_currencies,
         count(*) FILTER (WHERE payment_method = 'Crypto Potato') AS invalid_payment_methods
  FROM payment_raw GROUP BY source_file
),
distinct_per_file AS (
  SELECT source_file, count(*) AS d FROM (
    SELECT DISTINCT source_file, transaction_id, customer_id, "timestamp", merchant, amount, currency,
           payment_method, country, device, category FROM payment_raw) x
  GROUP BY source_file
)
SELECT p.source_file, p.ingested_at, CAST(p.raw_rows AS BIGINT) AS raw_rows,
       CAST(missing_merchants AS BIGINT) AS missing_merchants, CAST(missing_customers AS BIGINT) AS missing_customers,
       CAST(negative_amounts AS BIGINT) AS negative_amounts, CAST(invalid_currencies AS BIGINT) AS invalid_currencies,
       CAST(invalid_payment_methods AS BIGINT) AS invalid_payment_methods,
       CAST(p.raw_rows - d.d AS BIGINT) AS duplicate_rows
FROM per_file p JOIN distinct_per_file d USING (source_file)
"""

CONFLICTING_TRANSACTION_IDS_SQL = f"""
WITH v AS (SELECT transaction_id, count(*) AS versions FROM (SELECT DISTINCT * FROM ({_RAW}) r) d
           WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) >= 2)
SELECT v.transaction_id, CAST(v.versions AS BIGINT) AS versions, CAST(count(*) AS BIGINT) AS raw_rows,
       min(p.ingested_at) AS first_seen, max(p.ingested_at) AS last_seen
FROM v JOIN payment_raw p ON p.transaction_id = v.transaction_id
GROUP BY v.transaction_id, v.versions
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date, "timestamp",
         epoch_us(ingested_at) - epoch_us(CAST("timestamp" AS TIMESTAMP)) AS delay_us
  FROM payment_raw
)
SELECT arrival_date, CAST(count(*) AS BIGINT) AS raw_rows,
       CAST(count(*) FILTER (WHERE delay_us > 86400000000) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS null_timestamps,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY arrival_date
"""


# ---------------------------------------------------------------------------
# Code inventory and merchant name variants.
# ---------------------------------------------------------------------------

# Valid values of the coded columns of a raw record.
CODE_DOMAINS = {
    "currency": ("EUR", "USD", "INR"),
    "payment_method": ("Credit Card", "Debit Card", "Net Banking"),
    "country": ("India", "Netherlands", "Germany", "United Kingdom", "United States"),
    "device": ("Mobile", "Desktop", "Tablet"),
    "category": ("Shopping", "Food", "Transport", "Entertainment", "Healthcare", "Travel", "Bills"),
}


def invalid_code_values(raw: DataFrame, domains: dict = CODE_DOMAINS) -> DataFrame:
    """Every off-domain value (NULL included) of each coded column with its raw row count.

    One scan: each row is unfolded into (column, value) pairs, off-domain pairs
    are kept and counted with a partial aggregation.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in domains])
    ).alias("p")
    off = None
    for c, values in domains.items():
        cond = (F.col("p.column_name") == F.lit(c)) & ~F.coalesce(F.col("p.value").isin(*values), F.lit(False))
        off = cond if off is None else off | cond
    return (
        raw.select(pairs)
        .where(off)
        .groupBy(F.col("p.column_name").alias("column_name"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def name_key(name: Column) -> Column:
    """Merchant name compared without case, surrounding blanks or repeated inner blanks."""
    return F.lower(F.regexp_replace(F.trim(name), r"\s+", " "))


def merchant_name_variants(raw: DataFrame) -> DataFrame:
    """Merchant names that differ only by case or blanks: variant count, rows and two sample spellings."""
    named = raw.where(F.col("merchant").isNotNull()).select(name_key(F.col("merchant")).alias("name_key"), "merchant")
    return (
        named.groupBy("name_key")
        .agg(
            F.count_distinct("merchant").alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.min("merchant").alias("first_spelling"),
            F.max("merchant").alias("last_spelling"),
        )
        .where(F.col("variants") > 1)
    )


def _code_sql() -> str:
    parts = []
    for c, values in CODE_DOMAINS.items():
        listed = ", ".join("'" + v + "'" for v in values)
        parts.append(
            f"SELECT '{c}' AS column_name, {c} AS value FROM payment_raw WHERE {c} IS NULL OR {c} NOT IN ({listed})"
        )
    union = " UNION ALL ".join(parts)
    return (
        f"SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM ({union}) x GROUP BY column_name, value"
    )


INVALID_CODE_VALUES_SQL = _code_sql()

MERCHANT_NAME_VARIANTS_SQL = r"""
WITH n AS (
  SELECT lower(regexp_replace(trim(merchant), '\s+', ' ', 'g')) AS name_key, merchant
  FROM payment_raw WHERE merchant IS NOT NULL
)
SELECT name_key, CAST(count(DISTINCT merchant) AS BIGINT) AS variants, CAST(count(*) AS BIGINT) AS rows,
       min(merchant) AS first_spelling, max(merchant) AS last_spelling
FROM n GROUP BY name_key HAVING count(DISTINCT merchant) > 1
"""
