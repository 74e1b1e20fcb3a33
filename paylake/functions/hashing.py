"""Seeded, partition-independent pseudo-random draws.

A draw hashes the seed, a salt (such as the column being corrupted) and row
values with xxhash64, so the same input and seed give the same draw whatever
the partitioning or row order. ``rand(seed)`` would change with the layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def uniform(seed: int, salt: str, *cols: Column) -> Column:
    """A double in [0, 1) determined by ``seed``, ``salt`` and the given values."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def bounded(seed: int, salt: str, modulus: int, *cols: Column) -> Column:
    """An integer in [0, modulus) determined by ``seed``, ``salt`` and the values."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols), F.lit(int(modulus)))


def picked(seed: int, salt: str, fraction: float, *cols: Column) -> Column:
    """True for a seeded share ``fraction`` of rows, chosen by their values."""
    return uniform(seed, salt, *cols) < F.lit(float(fraction))


def record_key(df_columns: dict) -> Column:
    """SHA-256 of a canonical encoding of a record; equal records get equal keys.

    ``df_columns`` maps field names to Columns. NULL and empty text stay apart,
    NaN equals NaN and -0.0 equals 0.0, as in Spark's grouping, and timestamps
    keep microseconds. Used as a fixed-size key for streaming state and for
    record sets kept across batches, where the record itself would be wider.
    """
    fields = []
    for name, c in df_columns.items():
        fields.append(c.alias(name))
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), 256)
