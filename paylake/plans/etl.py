"""The cleaning stage: audit raw records, clean and enrich them, write and verify the processed table.

The whole stage is one Spark job over one raw scan and one shuffle. Raw rows
are grouped by the ten business columns (the dedup), and the audit and funnel
counts are observed on that grouped stream while the cleaned rows continue to
the Parquet write. The written table is then read back for verification, which
Parquet answers from file footers plus a few rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.operators import cleaning, quality
from paylake.rules import DEFAULT_RULES, Rules
from paylake.sources.csv import load_with_quarantine
from paylake.sources.parquet import Verification, verify_table, write_table


@dataclass
class EtlResult:
    """Outcome of one cleaning run."""

    audit: dict
    funnel: list
    processed_path: str
    verification: Verification


def processed_with_audit(
    raw: DataFrame, rules: Rules = DEFAULT_RULES, rows: int | None = None
) -> tuple[DataFrame, Observation]:
    """The processed rows and an observation that fills with audit and funnel counts when they run.

    ``rows`` is the number of raw rows, counted if not given.
    """
    obs = Observation("raw_quality")
    counted = quality.record_counts(cleaning.business(raw), rows=rows).observe(obs, *quality.pass_aggregates(rules))
    kept = (
        counted.drop("n")
        .transform(lambda d: cleaning.keep_currencies(d, rules))
        .transform(cleaning.keep_positive)
        .transform(lambda d: cleaning.fill_missing(d, "merchant", rules.merchant_placeholder))
    )
    return cleaning.enrich(kept, rules), obs


def run_etl(spark: SparkSession, raw: DataFrame, processed_path: str, rules: Rules = DEFAULT_RULES) -> EtlResult:
    """Audit, clean, enrich and write ``raw`` to ``processed_path`` (replacing it), then verify it."""
    processed, obs = processed_with_audit(raw, rules)
    write_table(processed, processed_path)
    counts = {k: int(v or 0) for k, v in obs.get.items()}
    audit = {k: counts[k] for k in quality.AUDIT_COLUMNS}
    funnel = quality.funnel_rows(counts)
    verification = verify_table(spark, processed_path)
    check_rows(verification, counts)
    return EtlResult(audit, funnel, processed_path, verification)


def merge_uploads(
    spark: SparkSession, raw: DataFrame, lines: DataFrame, root: str, rules: Rules = DEFAULT_RULES
) -> tuple[EtlResult, dict]:
    """Clean uploaded CSV lines together with delivered records into ``<root>/processed``.

    Malformed lines go to ``<root>/quarantine`` with a reason. A record that several files or both sources
    hold counts once, so merging a file again changes nothing. Returns the run and the counts of loaded and
    quarantined lines.
    """
    counts = load_with_quarantine(lines, f"{root}/uploaded", f"{root}/quarantine")
    uploaded = spark.read.parquet(f"{root}/uploaded")
    together = cleaning.business(raw).unionByName(cleaning.business(uploaded))
    return run_etl(spark, together, f"{root}/processed", rules), counts


def check_rows(verification: Verification, counts: dict) -> None:
    """Fail if the table read back doesn't hold the rows that the audit saw pass."""
    if verification.rows != counts["positive_amount"]:
        raise RuntimeError(f"wrote {counts['positive_amount']} rows but read {verification.rows} back")


def audit_frame(spark: SparkSession, audit: dict) -> DataFrame:
    """The audit counts as a one-row DataFrame."""
    cols = ", ".join(f"{c} bigint" for c in quality.AUDIT_COLUMNS)
    return spark.createDataFrame([tuple(audit[c] for c in quality.AUDIT_COLUMNS)], cols)


def funnel_frame(spark: SparkSession, funnel: list) -> DataFrame:
    """The funnel as (stage, rows) rows."""
    return spark.createDataFrame(funnel, "stage string, rows bigint").select("stage", F.col("rows"))
