"""Defect injection: corrupt a seeded share of any table's rows to test quality rules.

Whether a row is picked is a hash of the seed, the defect (its column) and
the row's values, so the same input and seed give the same output whatever
the partitioning or row order, and defects on different columns are drawn
independently (a row can get several). Picks are per row in expectation of
the fraction; no global count or sort is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.hashing import picked


def _row(df: DataFrame) -> list:
    return [F.col(c) for c in df.columns]


def inject_nulls(df: DataFrame, column: str, fraction: float, seed: int = 42) -> DataFrame:
    """Set ``column`` to NULL in a seeded share of rows."""
    pick = picked(seed, f"null:{column}", fraction, *_row(df))
    return df.withColumn(column, F.when(~pick, F.col(column)))


def inject_negatives(df: DataFrame, column: str = "amount", fraction: float = 0.005, seed: int = 42) -> DataFrame:
    """Flip the sign of ``column`` in a seeded share of rows (NULL stays NULL)."""
    pick = picked(seed, f"negate:{column}", fraction, *_row(df))
    return df.withColumn(column, F.when(pick, -F.col(column)).otherwise(F.col(column)))


def inject_value(df: DataFrame, column: str, value, fraction: float, seed: int = 42) -> DataFrame:
    """Write a known-bad ``value`` into ``column`` in a seeded share of rows."""
    pick = picked(seed, f"value:{column}", fraction, *_row(df))
    return df.withColumn(column, F.when(pick, F.lit(value)).otherwise(F.col(column)))


def inject_duplicates(df: DataFrame, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """Every row once, plus one exact copy of a seeded share of rows; ``df`` is computed once."""
    times = F.when(picked(seed, "duplicate", fraction, *_row(df)), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return df.select("*", F.explode(times).alias("_time")).drop("_time")


# Standard defect plan: (kind, column, value, fraction).
STANDARD_NULLS = (("merchant", 0.01), ("customer_id", 0.005))
STANDARD_NEGATIVES = (("amount", 0.005),)
STANDARD_CODES = (("currency", "XYZ", 0.003), ("payment_method", "Crypto Potato", 0.003))
STANDARD_DUPLICATES = 0.02


def inject_standard_nulls(df: DataFrame, seed: int = 42) -> DataFrame:
    """Merchant NULL in 1% and customer NULL in 0.5% of rows, drawn independently."""
    picks = {c: picked(seed, f"null:{c}", f, *_row(df)) for c, f in STANDARD_NULLS}
    return df.withColumns({c: F.when(~p, F.col(c)) for c, p in picks.items()})


def inject_standard_codes(df: DataFrame, seed: int = 42) -> DataFrame:
    """Currency 'XYZ' in 0.3% and payment method 'Crypto Potato' in 0.3% of rows, drawn independently."""
    picks = {c: (picked(seed, f"value:{c}", f, *_row(df)), v) for c, v, f in STANDARD_CODES}
    return df.withColumns({c: F.when(p, F.lit(v)).otherwise(F.col(c)) for c, (p, v) in picks.items()})


def inject_standard_defects(df: DataFrame, seed: int = 42) -> DataFrame:
    """All standard defects, each picked from the clean row, then 2% exact copies of the dirty rows."""
    row = _row(df)
    changes = {}
    for column, fraction in STANDARD_NULLS:
        changes[column] = F.when(~picked(seed, f"null:{column}", fraction, *row), F.col(column))
    for column, fraction in STANDARD_NEGATIVES:
        pick = picked(seed, f"negate:{column}", fraction, *row)
        changes[column] = F.when(pick, -F.col(column)).otherwise(F.col(column))
    for column, value, fraction in STANDARD_CODES:
        pick = picked(seed, f"value:{column}", fraction, *row)
        changes[column] = F.when(pick, F.lit(value)).otherwise(F.col(column))
    dirty = df.withColumns(changes)
    return inject_duplicates(dirty, STANDARD_DUPLICATES, seed)
