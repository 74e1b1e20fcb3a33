"""Runnable jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the payment tables as ``<name>.parquet`` (see
:mod:`paylake.sources.tables`). Jobs that write place their output in a fresh
folder under the session's shared checkpoint folder.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions import calendar, flags, money
from paylake.operators import (
    baskets,
    cleaning,
    customers,
    defects,
    disputes,
    double_booking,
    drift,
    evidence,
    history,
    latest,
    lifelike,
    misspellings,
    models,
    outliers,
    payouts,
    quality,
    rates,
    reversals,
    sketches,
    summaries,
    synthetic,
)
from paylake.plans import end_to_end, etl, generate, incremental, pseudonyms, publish, running, star_schema
from paylake.rules import DEFAULT_RULES
from paylake.schema import PROCESSED_SCHEMA
from paylake.sources import csv as csv_io
from paylake.sources import parquet as pq
from paylake.sources.storage import materialize, new_folder
from paylake.sources.tables import DISPUTE_CASES, FX_RATES, PAYMENT_CSV_LINES, PAYMENT_REVERSALS, load, raw_payments

#: Records in a bucket of a stored keyed table: about what one task rewrites in a few seconds.
ROWS_PER_BUCKET = 1_000_000
#: Session setting with the secret behind published pseudonyms; Spark hides settings of such names in its logs.
PSEUDONYM_SECRET = "spark.paylake.pseudonyms.secret"


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.business(raw_payments(spark, data_dir))


def _processed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.process(raw_payments(spark, data_dir))


# --- cleaning and enrichment ------------------------------------------------


def processed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, converted and enriched processed table."""
    return _processed(spark, data_dir)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw records over the ten business columns."""
    return cleaning.deduplicate(_raw(spark, data_dir))


def filter_valid_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose currency is allow-listed."""
    return cleaning.keep_currencies(_raw(spark, data_dir))


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a finite amount above zero."""
    return cleaning.keep_positive(_raw(spark, data_dir))


def fill_missing_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with a NULL merchant replaced by the placeholder."""
    return cleaning.fill_missing(_raw(spark, data_dir), "merchant", DEFAULT_RULES.merchant_placeholder)


def convert_to_eur(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw amount in euros at the fixed rates."""
    raw = raw_payments(spark, data_dir)
    return raw.select(
        "transaction_id", "amount", "currency", money.to_eur(F.col("amount"), F.col("currency")).alias("amount_eur")
    )


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock hour of each raw payment."""
    raw = raw_payments(spark, data_dir)
    return raw.select("transaction_id", "timestamp", calendar.hour_of(F.col("timestamp")).alias("hour"))


def day_of_week_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """English weekday name of each raw payment's date."""
    raw = raw_payments(spark, data_dir)
    return raw.select("transaction_id", "timestamp", calendar.day_name(F.col("timestamp")).alias("day_of_week"))


def flag_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saturday/Sunday flag of each raw payment."""
    raw = raw_payments(spark, data_dir)
    return raw.select("transaction_id", "timestamp", calendar.is_weekend(F.col("timestamp")).alias("is_weekend"))


def flag_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-value flag on the converted amount of each raw payment."""
    raw = raw_payments(spark, data_dir)
    eur = money.to_eur(F.col("amount"), F.col("currency"))
    return raw.select(
        "transaction_id",
        eur.alias("amount_eur"),
        flags.is_high_value(eur, DEFAULT_RULES.high_value_threshold).alias("high_value"),
    )


def flag_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payer-country-abroad flag of each raw payment."""
    raw = raw_payments(spark, data_dir)
    return raw.select(
        "transaction_id",
        "country",
        flags.is_international(F.col("country"), DEFAULT_RULES.home_country).alias("international"),
    )


def day_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday name and chronological day number of each raw payment."""
    raw = raw_payments(spark, data_dir)
    day = calendar.day_name(F.col("timestamp"))
    return raw.select("transaction_id", day.alias("day_of_week"), calendar.day_number(day).alias("day_number"))


def conversion_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten processed rows showing the euro conversion, for a visual check."""
    cols = ["timestamp", "amount", "currency", "amount_eur", "high_value", "country"]
    return _processed(spark, data_dir).select(*cols).limit(10)


# --- audit ------------------------------------------------------------------


def _single_audit(column: str, what: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.audit(_raw(spark, data_dir), column)

    job.__name__ = f"audit_{column}"
    job.__doc__ = f"One-row count of {what}."
    return job


audit_missing_merchants = _single_audit("missing_merchants", "raw rows without a merchant")
audit_missing_customers = _single_audit("missing_customers", "raw rows without a customer")
audit_negative_amounts = _single_audit("negative_amounts", "raw rows with an amount below zero")
audit_invalid_currencies = _single_audit("invalid_currencies", "raw rows with the known bad currency code")
audit_invalid_payment_methods = _single_audit(
    "invalid_payment_methods", "raw rows with the known bad payment method"
)
audit_duplicate_rows = _single_audit("duplicate_rows", "surplus copies of raw records")


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw-data quality count in one row, from one pass."""
    return quality.audit_report(_raw(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step."""
    return quality.cleaning_funnel(_raw(spark, data_dir))


def audit_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per delivered file."""
    return quality.audit_by_source_file(raw_payments(spark, data_dir))


def conflicting_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carrying more than one distinct record."""
    return quality.conflicting_transaction_ids(raw_payments(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving raw rows per UTC arrival day."""
    return quality.late_arrival_report(raw_payments(spark, data_dir))


# --- summaries --------------------------------------------------------------


def _written_summary(name: str, build, order, what: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        out = new_folder(spark, name)
        pq.write_ordered(build(_processed(spark, data_dir)), out, order())
        return pq.read_ordered(spark, out, order())

    job.__name__ = name
    job.__doc__ = f"{what}; written as an ordered summary folder (replacing earlier output) and read back."
    return job


def _by(measure: str, key: str):
    return lambda: summaries.measure_order(measure, key)


merchant_summary = _written_summary(
    "merchant_summary", summaries.merchant_summary, _by(summaries.REVENUE, "merchant"),
    "Count, total, mean and largest euro payment per merchant, highest revenue first",
)
category_summary = _written_summary(
    "category_summary", summaries.category_summary, _by(summaries.REVENUE, "category"),
    "Count, total, mean and largest euro payment per category, highest revenue first",
)
country_summary = _written_summary(
    "country_summary", summaries.country_summary, _by(summaries.REVENUE, "country"),
    "Count, total and mean per payer country, highest revenue first",
)
payment_summary = _written_summary(
    "payment_summary", summaries.payment_summary, _by(summaries.COUNT, "payment_method"),
    "Count, total and mean per payment method, invalid methods included, most payments first",
)
time_summary = _written_summary(
    "time_summary", summaries.time_summary, summaries.time_order,
    "Count, total and mean per weekday and hour, in chronological order",
)
customer_summary = _written_summary(
    "customer_summary", summaries.customer_summary, _by("total_spent_eur", "customer_id"),
    "The 1,000 customers with the largest euro spend, with count, total, mean and largest payment",
)


merchant_summary_normalised = _written_summary(
    "merchant_summary_normalised", summaries.merchant_summary_normalised, _by(summaries.REVENUE, "merchant"),
    "Revenue per merchant over names that differ only by case, blanks or Unicode form",
)


def customer_summary_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euro spend per customer for all customers."""
    return summaries.customer_summary_all(_processed(spark, data_dir))


def hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue per hour of day."""
    return summaries.hourly_summary(_processed(spark, data_dir))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue per weekday."""
    return summaries.daily_summary(_processed(spark, data_dir))


def weekend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue on weekends versus weekdays."""
    return summaries.weekend_summary(_processed(spark, data_dir))


def category_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue per category and weekday."""
    return summaries.category_day_summary(_processed(spark, data_dir))


def device_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue per device."""
    return summaries.device_summary(_processed(spark, data_dir))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue per flag combination."""
    return summaries.flag_summary(_processed(spark, data_dir))


def daily_merchant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and revenue per merchant per calendar day."""
    return summaries.daily_merchant_revenue(_processed(spark, data_dir))


def one_pass_dimension_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant, category, country and payment-method summaries from one scan."""
    return summaries.dimension_summaries(_processed(spark, data_dir))


def merchant_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each merchant's share of revenue and its rank."""
    return summaries.merchant_revenue_share(_processed(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each published summary adds up to the processed table; fails the run if not."""
    root = new_folder(spark, "reconciled")
    processed = spark.read.parquet(pq.write_table(_processed(spark, data_dir), f"{root}/processed"))
    paths = publish.publish(processed, root, names=summaries.RECONCILED)
    published = {name: spark.read.parquet(path) for name, path in paths.items()}
    return summaries.check_balanced(summaries.reconciliation(processed, published))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by revenue with gap-free positions."""
    return summaries.sort_by_measure(summaries.summarize(_processed(spark, data_dir), "merchant", with_mean=False))


def sort_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-hour slots in chronological order."""
    return summaries.sort_chronological(summaries.time_summary(_processed(spark, data_dir)))


def top_k_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,000 customers with the largest euro spend."""
    return summaries.top_k_spenders(_processed(spark, data_dir), DEFAULT_RULES.top_customers)


# --- sources and sinks ------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions parsed from landed CSV lines."""
    return csv_io.parse_csv_lines(load(spark, data_dir, PAYMENT_CSV_LINES))


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines and quarantine malformed ones; returns the quarantined lines as written."""
    lines = load(spark, data_dir, PAYMENT_CSV_LINES)
    raw_out = new_folder(spark, "raw_loaded")
    bad_out = new_folder(spark, "quarantine")
    counts = csv_io.load_with_quarantine(lines, raw_out, bad_out)
    print(f"quarantine: loaded {counts['loaded']} rows, quarantined {counts['quarantined']} lines")
    return spark.read.parquet(bad_out)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw table, all twelve columns."""
    return raw_payments(spark, data_dir)


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table over an earlier, different table and read the folder back."""
    out = new_folder(spark, "parquet_overwrite")
    # The folder first holds another table (the daily rates), which the write must replace.
    pq.write_table(load(spark, data_dir, FX_RATES), out)
    pq.write_table(_processed(spark, data_dir), out)
    return spark.read.parquet(out)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw transactions as headed CSV and read them back unchanged."""
    out = new_folder(spark, "csv_export")
    rows = csv_io.write_raw(_raw(spark, data_dir), out)
    print(f"csv_export: wrote {rows} rows")
    return csv_io.read_raw(spark, out, exact_round_trip=True)


def processed_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table by event date and count the rows of each written partition."""
    out = new_folder(spark, "processed_by_date")
    pq.write_by_event_date(_processed(spark, data_dir), out)
    back = pq.read_by_event_date(spark, out, PROCESSED_SCHEMA)
    return back.groupBy(pq.PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def write_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table, read it back and report schema and row count."""
    out = new_folder(spark, "processed")
    pq.write_table(_processed(spark, data_dir), out)
    return pq.schema_report(spark, out)



# --- customers --------------------------------------------------------------


def customer_first_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last purchase, active days and payments per customer."""
    return customers.first_last_purchase(_processed(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running euro spend and payment number of each customer over time."""
    return customers.running_spend(_processed(spark, data_dir))


def customer_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 scores per customer."""
    return customers.rfm_segments(_processed(spark, data_dir))


# --- disputes and rates -----------------------------------------------------


def dispute_case_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dispute outcome per transaction."""
    return disputes.case_outcomes(load(spark, data_dir, DISPUTE_CASES))


def dispute_rate_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes and chargebacks per merchant as a share of its payments."""
    return disputes.dispute_rate_by_merchant(_processed(spark, data_dir), load(spark, data_dir, DISPUTE_CASES))


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refunds and chargebacks with the payment that each returns, or why there is none."""
    return reversals.match_reversals(load(spark, data_dir, PAYMENT_REVERSALS), _processed(spark, data_dir))


def net_merchant_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per merchant less refunds and chargebacks; bookings without a single payment are set aside."""
    root = new_folder(spark, "net_revenue")
    processed = materialize(_processed(spark, data_dir).select("transaction_id", "merchant", "amount_eur"))
    matched = materialize(reversals.match_reversals(load(spark, data_dir, PAYMENT_REVERSALS), processed))
    pq.write_table(matched.where(~F.col("status").isin(*reversals.SETTLED_STATUSES)), f"{root}/set_aside")
    return spark.read.parquet(pq.write_table(reversals.net_revenue(processed, matched), f"{root}/merchants"))


def chargeback_settlement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lost disputes against booked chargebacks, with losses in euros."""
    return reversals.settlement_check(load(spark, data_dir, DISPUTE_CASES), load(spark, data_dir, PAYMENT_REVERSALS))


def payment_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment described by its customer's earlier payments."""
    return history.payment_history_features(_processed(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and revenue per month at its close and now."""
    return history.month_close_restatement(raw_payments(spark, data_dir))


def fx_daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per currency per day, gaps filled from the last known rate."""
    return rates.daily_rate_calendar(load(spark, data_dir, FX_RATES))


def convert_with_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed payments converted at the daily published rate of their date."""
    return rates.convert_with_daily_rates(_processed(spark, data_dir), load(spark, data_dir, FX_RATES))


# --- sketches and outliers --------------------------------------------------


def approx_distinct_customers_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per merchant."""
    return sketches.approx_distinct_customers_by_merchant(_processed(spark, data_dir))


def approx_daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct paying customers per day."""
    return sketches.approx_daily_active_customers(_processed(spark, data_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of euro amounts per category."""
    return sketches.approx_amount_quantiles_by_category(_processed(spark, data_dir))


def approx_median_amount_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median euro amount per country."""
    return sketches.approx_median_amount_by_country(_processed(spark, data_dir))


def approx_heavy_hitter_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of processed payments."""
    return sketches.approx_heavy_hitter_customers(_processed(spark, data_dir))


def amount_outliers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments more than three standard deviations from their category mean."""
    return outliers.amount_outliers_by_category(_processed(spark, data_dir))


def amount_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn each customer's usual spending and flag payments that deviate from it."""
    processed = materialize(_processed(spark, data_dir).select("transaction_id", "customer_id", "timestamp", "amount_eur"))
    return outliers.flag_unusual_amounts(processed, outliers.customer_spending_model(processed))


# --- defects and generation -------------------------------------------------


def _distinct_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.deduplicate(_raw(spark, data_dir))


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with merchant NULL in 1% and customer NULL in 0.5% of rows."""
    return defects.inject_standard_nulls(_distinct_raw(spark, data_dir))


def inject_negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with 0.5% of amounts negated."""
    return defects.inject_negatives(_distinct_raw(spark, data_dir), "amount", 0.005)


def inject_invalid_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows with 'XYZ' currencies and 'Crypto Potato' methods in 0.3% of rows each."""
    return defects.inject_standard_codes(_distinct_raw(spark, data_dir))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows plus exact copies of 2% of them."""
    return defects.inject_duplicates(_distinct_raw(spark, data_dir), 0.02)


def synthetic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many seeded stand-in transactions as the raw table has rows."""
    raw = raw_payments(spark, data_dir)
    return synthetic.synthesize(spark, raw.count(), merchants=synthetic.common_merchants(raw))


def generate_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize as many rows as the raw table, inject defects, write dirty CSV and read it back."""
    out = new_folder(spark, "generated_csv")
    raw = raw_payments(spark, data_dir)
    back, written = generate.generate(spark, raw.count(), out, merchants=synthetic.common_merchants(raw))
    print(f"generate_stage: wrote {written} rows")
    return back


# --- whole stages -----------------------------------------------------------


def etl_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit, clean, enrich, write and verify the processed table; returns it as written."""
    out = new_folder(spark, "processed")
    result = etl.run_etl(spark, raw_payments(spark, data_dir), out)
    print(f"etl_stage: audit {result.audit}; funnel {result.funnel}; verified {result.verification.rows} rows")
    print(f"etl_stage: schema {result.verification.schema.simpleString()}", *result.verification.sample, sep="\n")
    return spark.read.parquet(result.processed_path)


def publish_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed table, read it back and write the six summaries; returns rows per summary."""
    root = new_folder(spark, "analytics")
    result = etl.run_etl(spark, raw_payments(spark, data_dir), f"{root}/processed")
    paths = publish.publish(spark.read.parquet(result.processed_path), root)
    return publish.written_rows(spark, paths)


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to audit, processed table and six summaries in one restartable job."""
    return end_to_end.run_end_to_end(spark, raw_payments(spark, data_dir), new_folder(spark, "end_to_end"))


def merge_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV lines and delivered payments as one processed table; malformed lines are quarantined."""
    lines = load(spark, data_dir, PAYMENT_CSV_LINES)
    result, counts = etl.merge_uploads(spark, raw_payments(spark, data_dir), lines, new_folder(spark, "merged"))
    print(f"merge_uploads: {counts['loaded']} lines loaded, {counts['quarantined']} quarantined")
    return spark.read.parquet(result.processed_path)


def incremental_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw files batch by batch (about four batches) and return the final processed table."""
    raw = raw_payments(spark, data_dir)
    files = raw.select("source_file").distinct().count()
    store = new_folder(spark, "incremental")
    incremental.ingest_all(spark, raw, store, max(1, -(-files // 4)))
    return incremental.processed_table(spark, store)


def latest_record_per_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered record per transaction id, from a stored table that two halves of the arrivals are merged into."""
    raw = raw_payments(spark, data_dir)
    rows, cut = raw.agg(F.count(F.lit(1)), F.percentile_approx("ingested_at", 0.5)).first()
    table = latest.latest_table(spark, new_folder(spark, "latest_records"), buckets=max(8, rows // ROWS_PER_BUCKET))
    if rows:
        latest.merge_files(table, raw.where(F.col("ingested_at") < F.lit(cut)), 0)
        latest.merge_files(table, raw.where(F.col("ingested_at") >= F.lit(cut)), 1)
    return table.read()


def incremental_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the six summaries, kept current while the raw files arrive in about four batches."""
    raw = raw_payments(spark, data_dir)
    files = raw.select("source_file").distinct().count()
    store = new_folder(spark, "running_summaries")
    running.take_deliveries(spark, raw, store, max(1, -(-files // 4)))
    return running.current_summaries(spark, store)


# --- models ---------------------------------------------------------------------


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered into spending segments by count, spend and timing features."""
    return models.customer_segments(_processed(spark, data_dir))


def chargeback_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier of disputes by payment and claim reason, save it, and report held-out ROC AUC."""
    trained = models.train_chargeback_model(_processed(spark, data_dir), load(spark, data_dir, DISPUTE_CASES), with_reason=True)
    path = new_folder(spark, "chargeback_model")
    trained.model.write().overwrite().save(path)
    return spark.createDataFrame(
        [(trained.train_rows, trained.test_rows, trained.test_auc, trained.base_rate, path)],
        "train_rows bigint, test_rows bigint, test_auc double, base_rate double, model_path string",
    )


def chargeback_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chargeback probability of every processed payment from a freshly trained model."""
    processed = _processed(spark, data_dir)
    trained = models.train_chargeback_model(processed, load(spark, data_dir, DISPUTE_CASES))
    return models.score_chargebacks(trained.model, processed)


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day euro revenue forecast per merchant from its daily history."""
    return models.forecast_daily_revenue(_processed(spark, data_dir), 7)


# --- checks of deliveries and merchants ---------------------------------------


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and column, how far its amounts and codes lie from those of all earlier files."""
    return drift.delivery_drift(raw_payments(spark, data_dir))


def double_booked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of payments that were probably booked twice under different transaction ids."""
    return double_booking.double_bookings(_processed(spark, data_dir))


def misspelt_merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant that each merchant name stands for, typing errors put right."""
    return misspellings.misspelt_merchants(_processed(spark, data_dir))


def merchants_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of merchants that at least 2% of the customers use, and how much more often than by chance."""
    return baskets.merchants_together(_processed(spark, data_dir))


# --- disputes, payouts and publishing -------------------------------------------


def _settlement(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored processed payments, the reversals, and the stored match between them."""
    columns = ["transaction_id", "customer_id", "merchant", "timestamp", "amount_eur"]
    processed = materialize(_processed(spark, data_dir).select(*columns))
    booked = load(spark, data_dir, PAYMENT_REVERSALS)
    return processed, booked, materialize(reversals.match_reversals(booked, processed))


def merchant_payout_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payout per merchant with debts carried forward; reversals without a single payment are written apart."""
    processed, booked, matched = _settlement(spark, data_dir)
    apart = new_folder(spark, "unsettled_reversals")
    matched.where(~F.col("status").isin(*reversals.SETTLED_STATUSES)).write.parquet(apart)
    print(f"merchant_payout_statement: reversals without a single payment are in {apart}")
    return payouts.payout_statement(processed, booked, matched)


def dispute_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispute: its payment, refunds already given and the customer's earlier undisputed purchases there."""
    return evidence.dispute_evidence(load(spark, data_dir, DISPUTE_CASES), *_settlement(spark, data_dir))


def pseudonymised_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments, disputes and reversals with pseudonyms for their ids; returns the written payments.

    The secret is read from the session (``PSEUDONYM_SECRET``). Without one, a new secret is drawn and
    forgotten, so that no later release can be joined with this one.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET, None)
    tables = {
        "payments": _processed(spark, data_dir),
        "disputes": load(spark, data_dir, DISPUTE_CASES),
        "reversals": load(spark, data_dir, PAYMENT_REVERSALS),
    }
    root = new_folder(spark, "pseudonymised")
    paths = pseudonyms.publish_pseudonymised(tables, root, secret.encode() if secret else secrets.token_bytes(32))
    return spark.read.parquet(paths["payments"])


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the processed payments as a fact table with four dimensions; returns the rows of each table."""
    paths = star_schema.publish_star(_processed(spark, data_dir), new_folder(spark, "star"))
    return star_schema.table_rows(spark, paths)


def lifelike_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many invented payments as there are processed ones, with the same shares and no real customer."""
    return lifelike.invent_payments(_processed(spark, data_dir), raw_payments(spark, data_dir))


# --- further analyses -----------------------------------------------------------


def invalid_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-domain values of each coded raw column with their row counts."""
    return quality.invalid_code_values(raw_payments(spark, data_dir))


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant names that differ only by case or blanks."""
    return quality.merchant_name_variants(raw_payments(spark, data_dir))


def fx_rate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-rate against daily-rate euro totals per currency and month."""
    return rates.fixed_rate_impact(_processed(spark, data_dir), load(spark, data_dir, FX_RATES))


def revenue_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the daily revenue forecast against a trailing-mean baseline."""
    return models.backtest_forecast(_processed(spark, data_dir), 7)


def customer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per month by first-purchase cohort."""
    return customers.retention_cohorts(_processed(spark, data_dir))


def chargeback_rate_by_claim_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disputes, chargebacks and chargeback rate per claim reason."""
    return disputes.chargeback_rate_by_claim_reason(load(spark, data_dir, DISPUTE_CASES))


def customer_churn_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers quiet for more than 60 days before the end of the data."""
    return customers.churn_flags(_processed(spark, data_dir), 60)
