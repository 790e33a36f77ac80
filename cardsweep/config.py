"""Business constants of the month-end run, gathered in one frozen object."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from decimal import Decimal

# Run date used when a job is given none: the May 2021 month-end run, whose
# report month is March 2021 (month key 32021).
DEFAULT_RUN_DATE = dt.date(2021, 5, 15)

# Work date of the import file a dimension load applies when given none.
DEFAULT_WORK_DATE = dt.date(2021, 3, 1)

# Currency to accounting-system currency code used by the payables export.
# Any other currency, and NULL, maps to the empty string.
CURRENCY_CODES = {
    "USD": "Z-US$",
    "CAD": "Z-C$",
    "GBP": "Z-UK",
    "EUR": "Z-EURO",
    "AUD": "Z-AUD",
    "HKD": "Z-HKD",
    "JPY": "Z-JPY",
    "ZAR": "Z-SA",
    "INR": "Z-INR",
}

# Sales tax shown (not deducted) on the settlement sheet, by currency.
TAX_RATES = {"CAD": Decimal("0.12")}


@dataclass(frozen=True)
class CloseConfig:
    """Parameters of the month-end close.

    period_lag_months: the report month is this many months before the run.
    sweep_day: day of the run month on which expired balances are swept.
    page_size: most card rows on one card-detail sheet; more go to the next page.
    shipping_method: constant column of the accounting export.
    sheet_name_limit: characters kept of the client-name list on the settlement sheet.
    """

    period_lag_months: int = 2
    sweep_day: int = 3
    page_size: int = 250_000
    shipping_method: str = "BEST WAY"
    sheet_name_limit: int = 254
    currency_codes: dict = field(default_factory=lambda: dict(CURRENCY_CODES))
    tax_rates: dict = field(default_factory=lambda: dict(TAX_RATES))
    sensitive_columns: tuple = ("client_key",)


DEFAULT_CONFIG = CloseConfig()
