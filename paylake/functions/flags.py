"""Boolean row flags. Flags are never NULL: unknown input counts as false."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_high_value(amount_eur: Column, threshold: float = 500.0) -> Column:
    """True when the rounded euro amount is strictly above ``threshold`` (NaN and NULL: false)."""
    return F.coalesce((amount_eur > F.lit(threshold)) & ~F.isnan(amount_eur), F.lit(False))


def is_international(country: Column, home: str = "Netherlands") -> Column:
    """True when the country is known and not exactly ``home``."""
    return F.coalesce(country != F.lit(home), F.lit(False))


def is_finite_positive(amount: Column) -> Column:
    """True for a finite amount strictly above zero; false for NaN and infinities, NULL for NULL.

    Written without ``coalesce`` so that, used as a filter, ``amount > 0`` reaches
    the Parquet scan as a pushed predicate (a NULL result drops the row anyway).
    """
    return (amount > F.lit(0.0)) & ~F.isnan(amount) & (amount != F.lit(float("inf")))
