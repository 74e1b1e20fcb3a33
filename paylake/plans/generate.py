"""The generation stage: seeded transactions with the standard defects, written as dirty CSV."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from paylake.operators.defects import inject_standard_defects
from paylake.operators.synthetic import DEFAULT_END, DEFAULT_START, MERCHANTS, synthesize
from paylake.sources.csv import read_raw, write_raw


def generate(
    spark: SparkSession,
    rows: int,
    path: str,
    *,
    seed: int = 42,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
    merchants: tuple[str, ...] = MERCHANTS,
) -> tuple[DataFrame, int]:
    """Write ``rows`` synthetic transactions plus defects and copies to ``path`` as headed CSV.

    Returns the files read back with the explicit schema and the written row count.
    """
    dirty = inject_standard_defects(synthesize(spark, rows, seed=seed, start=start, end=end, merchants=merchants), seed)
    written = write_raw(dirty, path)
    return read_raw(spark, path, exact_round_trip=True), written
