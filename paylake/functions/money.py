"""Money expressions: euro conversion and exact totals.

Amounts are binary doubles. Conversion multiplies two doubles and rounds the
product half up to cents, as Spark's ``round`` does. Totals are summed as
``decimal(38,2)`` so that they do not depend on partitioning or row order, and
are returned as doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.rules import DEFAULT_RULES, Rules

# The widest decimal with cents: amounts and sums up to 10^36 euros fit.
MONEY = "decimal(38,2)"


def rate_of(currency: Column, rates=None) -> Column:
    """Rate for ``currency`` from a fixed table; NULL for an unlisted or NULL code."""
    rates = DEFAULT_RULES.rates if rates is None else rates
    expr = None
    for code, rate in rates.items():
        cond = currency == F.lit(code)
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    return expr if expr is not None else F.lit(None).cast("double")


def to_eur(amount: Column, currency: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Amount in euros: double product with the fixed rate, rounded half up to 2 decimals.

    NaN stays NaN and infinities stay infinite; an unknown currency gives NULL.
    """
    return F.round(amount * rate_of(currency, rules.rates), 2)


def convert_at(amount: Column, rate: Column) -> Column:
    """Amount times a looked-up rate, rounded half up to cents."""
    return F.round(amount * rate, 2)


def exact_sum(amount_eur: Column) -> Column:
    """Exact sum of cent amounts, as a decimal (use :func:`as_money` to return a double)."""
    return F.sum(amount_eur.cast(MONEY))


def as_money(total: Column) -> Column:
    """Decimal total given as a double."""
    return total.cast("double")
