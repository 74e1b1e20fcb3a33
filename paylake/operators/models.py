"""Learned models over payments, trained and applied with Spark ML.

Feature tables are built with DataFrame aggregates and joins; fitting uses
Spark ML's distributed estimators (k-means||, L-BFGS logistic regression), and
scoring is a per-row transform in the executors. Train/test splits hash the
transaction id, so they do not depend on partitioning.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.calendar import event_date
from paylake.functions.hashing import uniform
from paylake.functions.money import MONEY
from paylake.operators.disputes import case_outcomes
from paylake.sources.storage import materialize, new_folder


def stored(model: PipelineModel, spark) -> PipelineModel:
    """Save a fitted model to the shared folder and continue with the stored copy.

    A freshly fitted model keeps its training summary, which refers to the
    session; once the session has used observed metrics that reference cannot
    be shipped to tasks. The stored copy has no summary, can be reused by later
    jobs, and scores the same.
    """
    path = new_folder(spark, "model")
    model.write().overwrite().save(path)
    return PipelineModel.load(path)

# --- customer segments ---------------------------------------------------------

SEGMENT_FEATURES = (
    "log_transactions",
    "log_total_eur",
    "log_mean_eur",
    "weekend_share",
    "night_share",
    "international_share",
    "active_day_share",
)


def customer_features(processed: DataFrame) -> DataFrame:
    """Per known customer: count, euro spend and timing features (one row per customer)."""
    per = processed.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum(F.col("amount_eur").cast(MONEY)).cast("double").alias("total_spent_eur"),
        F.avg(F.col("is_weekend").cast("double")).alias("weekend_share"),
        F.avg(F.coalesce((F.col("hour") < 6).cast("double"), F.lit(0.0))).alias("night_share"),
        F.avg(F.col("international").cast("double")).alias("international_share"),
        F.count_distinct(event_date(F.col("timestamp"))).alias("active_days"),
    )
    return per.select(
        "*",
        F.log1p("transactions").alias("log_transactions"),
        F.log1p("total_spent_eur").alias("log_total_eur"),
        F.log1p(F.col("total_spent_eur") / F.col("transactions")).alias("log_mean_eur"),
        (F.col("active_days") / F.col("transactions")).alias("active_day_share"),
    )


def customer_segments(processed: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Cluster customers into ``k`` spending segments on standardised features.

    The per-customer feature table is stored once (it feeds the count, the
    fit and the assignment); ``k`` is capped at the number of customers, and
    fewer than two customers are not clustered (a lone customer is segment 0).
    """
    features = materialize(customer_features(processed))
    customers = features.count()
    if customers < 2:
        # Nothing to cluster: a lone customer forms segment 0.
        return features.select(
            "customer_id", F.lit(0).alias("segment"), "transactions", "total_spent_eur",
            (F.col("total_spent_eur") / F.col("transactions")).alias("average_transaction_eur"),
            "weekend_share", "night_share", "international_share", "active_days",
        )
    k = max(2, min(int(k), customers))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50),
        ]
    )
    model = stored(pipeline.fit(features), processed.sparkSession)
    out = model.transform(features)
    return out.select(
        "customer_id",
        F.col("segment").cast("int").alias("segment"),
        "transactions",
        "total_spent_eur",
        (F.col("total_spent_eur") / F.col("transactions")).alias("average_transaction_eur"),
        "weekend_share",
        "night_share",
        "international_share",
        "active_days",
    )


# --- chargeback classifier --------------------------------------------------------

CATEGORICAL = ("currency", "payment_method", "device", "category", "country")
NUMERIC = ("log_amount_eur", "hour_or_noon", "is_weekend_num", "high_value_num", "international_num")
TEST_SHARE = 0.2


def payment_features(processed: DataFrame) -> DataFrame:
    """Numeric payment features next to the processed columns."""
    return processed.select(
        "*",
        F.log1p("amount_eur").alias("log_amount_eur"),
        F.coalesce(F.col("hour"), F.lit(12)).cast("double").alias("hour_or_noon"),
        F.col("is_weekend").cast("double").alias("is_weekend_num"),
        F.col("high_value").cast("double").alias("high_value_num"),
        F.col("international").cast("double").alias("international_num"),
    )


def labelled_disputes(processed: DataFrame, cases: DataFrame) -> DataFrame:
    """Disputed processed payments with their claim reason, their current outcome as ``label``, and a hashed split."""
    reason = F.lower(F.trim("claim_reason")).alias("claim_reason")
    outcomes = case_outcomes(cases).select("transaction_id", F.col("chargeback").cast("double").alias("label"), reason)
    rows = payment_features(processed).join(outcomes, "transaction_id")
    return rows.withColumn("is_test", uniform(7, "split", F.col("transaction_id")) < F.lit(TEST_SHARE))


def _classifier(categorical: tuple[str, ...]) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    encoded = [f"{c}_vec" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, *encoded], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
        ]
    )


@dataclass
class ChargebackModel:
    model: PipelineModel
    train_rows: int
    test_rows: int
    test_auc: float
    base_rate: float


def train_chargeback_model(processed: DataFrame, cases: DataFrame, with_reason: bool = False) -> ChargebackModel:
    """Fit the classifier on the training share and measure ROC AUC on the held-out share.

    ``with_reason`` adds the claim reason, which tells most about a dispute but which undisputed payments
    don't have; a model that scores those must do without.
    The labelled disputes are stored once (they feed the counts, the fit and
    the evaluation). Raises ``ValueError`` when the training share is empty or
    holds a single outcome, since no classifier can be learned from it.
    """
    data = materialize(labelled_disputes(processed, cases))
    stats = data.groupBy("is_test").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives")
    ).collect()
    counts = {bool(r["is_test"]): int(r["n"]) for r in stats}
    positives = {bool(r["is_test"]): float(r["positives"] or 0.0) for r in stats}
    train_n, train_pos = counts.get(False, 0), positives.get(False, 0.0)
    if train_n == 0 or train_pos in (0.0, float(train_n)):
        raise ValueError("the training share needs disputed payments with both outcomes")
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    model = stored(_classifier((*CATEGORICAL, "claim_reason") if with_reason else CATEGORICAL).fit(train), processed.sparkSession)
    auc = float("nan")
    if 0.0 < positives.get(True, 0.0) < counts.get(True, 0):
        scored = model.transform(test)
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    rate = sum(positives.values()) / max(1, sum(counts.values()))
    return ChargebackModel(model, train_n, counts.get(True, 0), float(auc), float(rate))


def score_chargebacks(model: PipelineModel, processed: DataFrame) -> DataFrame:
    """Chargeback probability of every processed payment."""
    scored = model.transform(payment_features(processed))
    return scored.select(
        "transaction_id",
        "customer_id",
        "merchant",
        "amount_eur",
        vector_to_array("probability")[1].alias("chargeback_probability"),
    )


# --- daily revenue forecast ------------------------------------------------------------


RECENT_DAYS = 28
METHODS = ("trend_weekday", "trailing_mean")


def daily_revenue(processed: DataFrame) -> DataFrame:
    """Exact euro revenue per merchant per day, from its first sale to the last day of the data.

    Days without a sale count as zero, also those after a merchant's last sale.
    """
    dated = processed.where(F.col("timestamp").isNotNull()).withColumn("day", event_date(F.col("timestamp")))
    per_day = materialize(dated.groupBy("merchant", "day").agg(F.sum(F.col("amount_eur").cast(MONEY)).alias("_rev")))
    end = F.lit(last_day(per_day)).cast("date")
    days = per_day.groupBy("merchant").agg(F.min("day").alias("_lo")).select("merchant", F.explode(F.sequence("_lo", end)).alias("day"))
    filled = days.join(per_day, ["merchant", "day"], "left")
    return filled.select("merchant", "day", F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue_eur"))


def last_day(series: DataFrame):
    """The last day of a daily series over all merchants; None if it is empty."""
    return series.agg(F.max("day").alias("d")).first()["d"]


def candidate_forecasts(series: DataFrame, end, horizon: int) -> DataFrame:
    """Per merchant and day after ``end``: the forecast of each method.

    ``trend_weekday`` is a least-squares line over the day index, solved from per-merchant sums, plus the
    merchant's mean residual on that weekday. ``trailing_mean`` is its mean over the last four weeks.
    Forecasts are not negative.
    """
    end = F.lit(end).cast("date")
    t = F.datediff(F.col("day"), F.lit("2000-01-01").cast("date")).cast("double")
    s = series.withColumn("t", t)
    recent = F.when(F.col("day") > F.date_sub(end, RECENT_DAYS), F.col("revenue_eur"))
    fit = s.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("revenue_eur").alias("sy"),
        F.sum(F.col("t") * F.col("revenue_eur")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.avg(recent).alias("trailing_mean"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    trend = fit.select("merchant", "slope", "intercept", "trailing_mean")
    line = F.col("intercept") + F.col("slope") * F.col("t")
    effect = (
        s.join(trend, "merchant")
        .groupBy("merchant", F.dayofweek("day").alias("weekday"))
        .agg(F.avg(F.col("revenue_eur") - line).alias("weekday_effect"))
    )
    ahead = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(horizon)))).alias("days_ahead"))
    ahead = ahead.withColumn("day", F.date_add(end, F.col("days_ahead"))).withColumn("t", t)
    out = ahead.withColumn("weekday", F.dayofweek("day")).join(effect, ["merchant", "weekday"], "left")
    value = F.greatest(line + F.coalesce(F.col("weekday_effect"), F.lit(0.0)), F.lit(0.0))
    return out.select("merchant", "day", "days_ahead", value.alias("trend_weekday"), "trailing_mean", "slope")


def holdout_errors(series: DataFrame, end, days: int) -> DataFrame:
    """Every merchant on each of the last ``days`` days, with the absolute error of each method.

    A merchant without earlier sales is forecast to sell nothing.
    """
    cut = end - timedelta(days=int(days))
    grid = series.select("merchant").distinct().select(
        "merchant", F.explode(F.sequence(F.lit(cut + timedelta(days=1)), F.lit(end))).alias("day")
    )
    forecast = candidate_forecasts(series.where(F.col("day") <= F.lit(cut)), cut, days)
    scored = grid.join(series, ["merchant", "day"], "left").join(forecast, ["merchant", "day"], "left").fillna(0.0)
    return scored.select("merchant", "day", *[F.abs(F.col(m) - F.col("revenue_eur")).alias(m) for m in METHODS])


def better_method(series: DataFrame, end, days: int) -> str:
    """The method to use, from the errors on the last ``days`` days.

    One week is a short test, so the trend must beat the plainer mean by more than one standard error.
    """
    trend, mean = METHODS
    gain = F.col(mean) - F.col(trend)
    found = holdout_errors(series, end, days).agg(F.avg(gain).alias("gain"), (F.stddev(gain) / F.sqrt(F.count(gain))).alias("error")).first()
    return trend if found["error"] is not None and found["gain"] > found["error"] else mean


def forecast_daily_revenue(processed: DataFrame, horizon: int = 7) -> DataFrame:
    """Euro revenue per merchant on the ``horizon`` days after the last day of the data.

    Both methods are tried on the last ``horizon`` days of the history (see :func:`better_method`).
    """
    series = materialize(daily_revenue(processed))
    end = last_day(series)
    method = better_method(series, end, horizon) if end else METHODS[1]
    return candidate_forecasts(series, end, horizon).select(
        "merchant",
        F.col("day").alias("forecast_date"),
        "days_ahead",
        F.col(method).alias("forecast_revenue_eur"),
        F.col("slope").alias("trend_eur_per_day"),
        F.lit(method).alias("method"),
    )


def backtest_forecast(processed: DataFrame, holdout_days: int = 7) -> DataFrame:
    """Mean absolute error on the last days held out: of the published forecast and of each method.

    The forecast's method is chosen from the days before the holdout, as it would have been then.
    """
    series = materialize(daily_revenue(processed))
    end = last_day(series)
    if end is None:
        return series.sparkSession.createDataFrame([], "model string, mae double, days bigint")
    cut = end - timedelta(days=int(holdout_days))
    method = better_method(series.where(F.col("day") <= F.lit(cut)), cut, holdout_days)
    errors = holdout_errors(series, end, holdout_days).withColumn("forecast", F.col(method))
    long = errors.unpivot(["merchant", "day"], ["forecast", *METHODS], "model", "err")
    return long.groupBy("model").agg(F.avg("err").alias("mae"), F.count(F.lit(1)).alias("days"))
