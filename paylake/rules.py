"""Business rules of the cleaning and enrichment stage, as one immutable value."""

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


def _frozen(mapping: Mapping[str, float]) -> Mapping[str, float]:
    return MappingProxyType(dict(mapping))


@dataclass(frozen=True)
class Rules:
    """Parameters of cleaning, conversion and flagging.

    ``rates`` are the fixed reference rates (euros per one unit of currency).
    The currency allow-list defaults to the rate keys, so every kept row has a
    rate and converts to a non-NULL euro amount.
    """

    # Fixed reference rates, euros per unit: EUR 1.00, USD 0.86, INR 0.010.
    rates: Mapping[str, float] = field(
        default_factory=lambda: _frozen({"EUR": 1.00, "USD": 0.86, "INR": 0.010})
    )
    allowed_currencies: tuple | None = None
    high_value_threshold: float = 500.0
    home_country: str = "Netherlands"
    weekend_days: tuple = ("Saturday", "Sunday")
    merchant_placeholder: str = "Unknown"
    top_customers: int = 1000
    # Known-bad codes that the audit counts.
    bad_currency: str = "XYZ"
    bad_payment_method: str = "Crypto Potato"

    @property
    def currencies(self) -> tuple:
        if self.allowed_currencies is not None:
            return tuple(self.allowed_currencies)
        return tuple(self.rates.keys())


DEFAULT_RULES = Rules()
