"""Exact decimal arithmetic of the sheets.

Money stays ``decimal(19,4)``; sums are cast back to it, so a total that no
longer fits raises under ANSI mode instead of losing digits.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(19,4)"
PERCENT_TYPE = "decimal(12,2)"


def money(col: Column) -> Column:
    """Round half away from zero to 4 places (the cast rounds that way)."""
    return col.cast(MONEY_TYPE)


def money_sum(col: Column | str) -> Column:
    return F.sum(col).cast(MONEY_TYPE)


def safe_ratio(num: Column, den: Column, on_zero: Column | None = None) -> Column:
    """``num / den``; a zero divisor gives ``on_zero`` (NULL by default), a NULL one NULL."""
    ratio = num / den
    zero = F.lit(None) if on_zero is None else on_zero
    return F.when(den == 0, zero).otherwise(ratio)


def average(total: Column, count: Column, on_zero: Column | None = None) -> Column:
    """Average to 4 places, half-up; ``on_zero`` when the count is 0."""
    return money(safe_ratio(total, count.cast("decimal(20,0)"), on_zero))


def month_percent(part: Column, whole: Column) -> Column:
    """``round(part / whole * 100, 2)``, NULL for a zero whole: multiply, then round."""
    return F.when(whole == 0, F.lit(None)).otherwise((part * 100) / whole).cast(PERCENT_TYPE)


def to_date_percent(part: Column, whole: Column) -> Column:
    """``round(part / whole, 2) * 100``: round first, so whole percents only."""
    ratio = F.when(whole == 0, F.lit(None)).otherwise(part / whole).cast("decimal(20,2)")
    return (ratio * 100).cast(PERCENT_TYPE)


def settlement_percent(part: Column, whole: Column) -> Column:
    """``part / whole`` cut (toward zero) to 4 places, times 100; 0 for a zero whole."""
    ten_thousandths = _truncating_div(part * 10000, whole)
    pct = (ten_thousandths.cast("decimal(20,0)") / 100).cast(PERCENT_TYPE)
    return F.when(whole == 0, F.lit(0).cast(PERCENT_TYPE)).otherwise(pct)


def _truncating_div(num: Column, den: Column) -> Column:
    """Integer quotient rounded toward zero: without its remainder the division is exact."""
    return ((num - num % den) / den).cast("decimal(20,0)")


def signed_amount(col: Column, sign: str) -> Column:
    """``abs(x)`` for ``sign='+'``; ``-abs(x)`` for ``sign='-'`` (a carried balance)."""
    return F.abs(col) if sign == "+" else -F.abs(col)


def conditional_tax(amount: Column, currency: Column, rates: dict[str, Decimal]) -> Column:
    """Tax at the currency's rate (currency compared trimmed and upper-cased), otherwise 0."""
    code = F.upper(F.trim(currency))
    out = F.lit(Decimal("0")).cast(MONEY_TYPE)
    for cur, rate in rates.items():
        out = F.when(code == cur, amount * F.lit(rate)).otherwise(out)
    return money(out)


def retained_share(total: Column, shared_cost: Column, share_pct: Column) -> Column:
    """``(total - shared_cost) * (1 - share_pct / 100)``, rounded to money."""
    return money((total - shared_cost) * (F.lit(1) - share_pct / 100))


def share_label(share_pct: Column) -> Column:
    """``12.50 %``: the share with two decimals and a percent sign; NULL share gives NULL."""
    return F.concat(share_pct.cast("decimal(12,2)").cast("string"), F.lit(" %"))


def percent(num: Column, den: Column, mode: str) -> Column:
    """The sheets' three percent rules: ``month``, ``to_date`` and ``settlement``."""
    rules = {"month": month_percent, "to_date": to_date_percent, "settlement": settlement_percent}
    return rules[mode](num, den)
