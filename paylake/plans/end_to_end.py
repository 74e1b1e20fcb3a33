"""One restartable job: raw files to audit report, processed table and six summaries.

Outputs live under one root, beside a small state table that names the last step
done and the input it was done for. A finished run is followed by a fresh one,
which replaces every output. Only a run that stopped part way, on the same raw
records, goes on where it stopped.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylake.operators import quality
from paylake.plans.etl import audit_frame, check_rows, processed_with_audit
from paylake.operators.cleaning import PROCESSED_SQL
from paylake.plans.publish import PUBLISHED_ROWS_SQL, SUMMARY_NAMES, publish
from paylake.rules import DEFAULT_RULES, Rules
from paylake.schema import BUSINESS_COLUMNS
from paylake.sources.parquet import verify_table, write_table
from paylake.sources.storage import completed

#: Last step of a run that needs nothing more.
FINISHED = "finished"
OUTPUTS = ("audit", "processed", *SUMMARY_NAMES)


class Interrupted(RuntimeError):
    """Raised by ``stop_after`` to stop a run part way (used to exercise restarts)."""


def _signature() -> list:
    """Row count and an order-free digest of the raw business columns."""
    digest = F.sum(F.xxhash64(*BUSINESS_COLUMNS).cast("decimal(20,0)")).cast("string")
    return [F.count(F.lit(1)).alias("rows"), digest.alias("digest")]


def output_paths(root: str) -> dict:
    root = root.rstrip("/")
    return {name: f"{root}/{name}" for name in OUTPUTS}


def run_end_to_end(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    rules: Rules = DEFAULT_RULES,
    *,
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume the whole job under ``root``; returns (output, rows) of the written outputs."""
    paths = output_paths(root)

    def checkpoint(name):
        if stop_after == name:
            raise Interrupted(name)

    state_path = f"{root.rstrip('/')}/state"
    state = spark.read.parquet(state_path).first() if completed(spark, state_path) else None

    def record(step, rows, digest):
        write_table(spark.createDataFrame([(step, rows, digest)], "step string, rows bigint, digest string"), state_path)
        return step

    step = None
    if state and state["step"] != FINISHED:
        rows, digest = raw.agg(*_signature()).first()
        step = state["step"] if (rows, digest) == (state["rows"], state["digest"]) else None
    if step is None:
        record(FINISHED, 0, "")  # what is there belongs to an earlier run until the new table stands
        seen = Observation("input")
        processed, obs = processed_with_audit(raw.observe(seen, *_signature()), rules, rows=raw.count())
        write_table(processed, paths["processed"])
        counts = {k: int(v or 0) for k, v in obs.get.items()}
        check_rows(verify_table(spark, paths["processed"]), counts)
        rows, digest = seen.get["rows"], seen.get["digest"]
        step = record("processed", rows, digest)
        checkpoint("processed")
        write_table(audit_frame(spark, {k: counts[k] for k in quality.AUDIT_COLUMNS}), paths["audit"])
        step = record("audit", rows, digest)
    elif step == "processed":
        write_table(quality.audit_report(raw, rules), paths["audit"])
        step = record("audit", rows, digest)
    checkpoint("audit")
    names = SUMMARY_NAMES[: SUMMARY_NAMES.index(stop_after) + 1] if stop_after in SUMMARY_NAMES else SUMMARY_NAMES
    publish(spark.read.parquet(paths["processed"]), root, rules, names=names)
    checkpoint(names[-1])
    record(FINISHED, rows, digest)
    return written_counts(spark, paths)


def written_counts(spark: SparkSession, paths: dict) -> DataFrame:
    """(output, rows) of each output as read back."""
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("output"), "rows")
        for n, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) over a view ``payment_raw``: rows of each written output.
OUTPUT_ROWS_SQL = (
    f"WITH processed AS ({PROCESSED_SQL}) "
    "SELECT 'audit' AS output, CAST(1 AS BIGINT) AS rows "
    "UNION ALL SELECT 'processed', CAST(count(*) AS BIGINT) FROM processed "
    "UNION ALL SELECT summary, rows FROM ("
    + PUBLISHED_ROWS_SQL.replace(f"WITH processed AS ({PROCESSED_SQL})", "", 1)
    + ") s"
)
