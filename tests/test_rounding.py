"""Euro conversion rounds the double product half up to cents, checked on generated amounts."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.functions import to_eur

RATES = {"EUR": 1.0, "USD": 0.86, "INR": 0.01}


def _expected(amount: float, currency: str) -> float:
    product = amount * RATES[currency]
    return float(Decimal(repr(product)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(min_value=-500_000_000, max_value=500_000_000), st.sampled_from(sorted(RATES))),
        min_size=50,
        max_size=400,
    )
)
def test_conversion_matches_decimal_half_up(spark, rows):
    data = [(cents / 100, currency) for cents, currency in rows] + [(8.75, "USD"), (0.40, "INR"), (500.0, "EUR")]
    df = spark.createDataFrame(data, "amount double, currency string")
    got = [r[0] for r in df.select(to_eur(F.col("amount"), F.col("currency"))).collect()]
    assert got == [_expected(a, c) for a, c in data]
    assert got[-3:] == [7.52, 0.0, 500.0]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=40)), min_size=1, max_size=300))
def test_exact_ranks_on_generated_values(spark, values):
    from paylake.operators.ranking import count_below_above

    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "v double")
    got = {r.v: (r.n_below, r.n_above) for r in count_below_above(df, "v", ranges=4).collect()}
    known = [v for v in values if v is not None]
    assert got == {float(v): (sum(x < v for x in known), sum(x > v for x in known)) for v in set(known)}
