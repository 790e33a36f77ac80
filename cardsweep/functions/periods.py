"""Report periods and month keys.

A month key is ``month * 10000 + year`` with the month unpadded, so March
2021 is 32021.  Keys do not sort by time; decode them before comparing.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_CONFIG, CloseConfig


@dataclass(frozen=True)
class ReportPeriod:
    """The report month of one run date."""

    run_date: dt.date
    start: dt.date  # first day of the report month
    end: dt.datetime  # last day of the report month at 23:59:59
    sweep_date: dt.date  # the sweep day of the run month
    key: int  # month * 10000 + year

    @property
    def year(self) -> int:
        return self.start.year

    @property
    def month(self) -> int:
        return self.start.month

    @property
    def start_instant(self) -> dt.datetime:
        """First instant of the report month, the ledger cutoff."""
        return dt.datetime(self.start.year, self.start.month, 1)

    @property
    def end_date(self) -> dt.date:
        return self.end.date()

    @property
    def month_label(self) -> str:
        return f"{calendar.month_name[self.month]}{self.year}"

    @property
    def run_label(self) -> str:
        return f"{self.year} {calendar.month_name[self.month]}_{self.sweep_date:%Y%m%d}"


def reporting_period(run_date: dt.date | str, config: CloseConfig = DEFAULT_CONFIG) -> ReportPeriod:
    """Report month ``period_lag_months`` before the run date, with its end, sweep date and key."""
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    if isinstance(run_date, dt.datetime):
        run_date = run_date.date()
    months = run_date.year * 12 + (run_date.month - 1) - config.period_lag_months
    year, month = divmod(months, 12)
    month += 1
    start = dt.date(year, month, 1)
    last = calendar.monthrange(year, month)[1]
    end = dt.datetime(year, month, last, 23, 59, 59)
    sweep = dt.date(run_date.year, run_date.month, config.sweep_day)
    return ReportPeriod(run_date, start, end, sweep, month * 10000 + year)


def period_from_key(key: int, config: CloseConfig = DEFAULT_CONFIG) -> ReportPeriod:
    """The period whose month key is ``key``: the run date is the lag after it."""
    month, year = divmod(key, 10000)
    months = year * 12 + (month - 1) + config.period_lag_months
    run_year, run_month = divmod(months, 12)
    return reporting_period(dt.date(run_year, run_month + 1, 1), config)


# Column versions ---------------------------------------------------------


def period_key(date_col: Column) -> Column:
    """Month key of a date: unpadded month, then the year, as an integer."""
    return (F.month(date_col) * 10000 + F.year(date_col)).cast("int")


def key_year(key: Column) -> Column:
    """Year of a month key (the last four digits)."""
    return (key % 10000).cast("int")


def key_month(key: Column) -> Column:
    """Month of a month key (the digits before the year)."""
    return F.floor(key / 10000).cast("int")


# The names the report code uses for the two halves of a key.
period_year = key_year
period_month = key_month


def key_month_start(key: Column) -> Column:
    """First day of the month a key names."""
    return F.make_date(key_year(key), key_month(key), F.lit(1))


def key_ordinal(key: Column) -> Column:
    """Months since year 0 of a key: sorts keys in calendar order."""
    return key_year(key) * 12 + key_month(key) - 1


def period_start_col(run_date: Column, lag_months: int = DEFAULT_CONFIG.period_lag_months) -> Column:
    return F.add_months(F.trunc(run_date, "MM"), -lag_months)


def period_end_col(run_date: Column, lag_months: int = DEFAULT_CONFIG.period_lag_months) -> Column:
    last = F.last_day(period_start_col(run_date, lag_months))
    return F.make_timestamp_ntz(F.year(last), F.month(last), F.dayofmonth(last), F.lit(23), F.lit(59), F.lit(59))


def sweep_date_col(run_date: Column, sweep_day: int = DEFAULT_CONFIG.sweep_day) -> Column:
    return F.make_date(F.year(run_date), F.month(run_date), F.lit(sweep_day))


def month_name(date_col: Column) -> Column:
    """English month name in full (``monthname`` abbreviates)."""
    return F.date_format(date_col, "MMMM")


def period_label(date_col: Column, style: str = "month", sweep_col: Column | None = None) -> Column:
    """Labels of a report month: ``month`` gives ``March1998``; ``run`` gives
    ``1998 March_19980503`` with the sweep date (``sweep_col``) as ``yyyyMMdd``."""
    month_year = F.concat(month_name(date_col), F.year(date_col).cast("string"))
    if style == "month":
        return month_year
    if style == "run":
        if sweep_col is None:
            raise ValueError("the run label needs the sweep date")
        return F.concat(F.year(date_col).cast("string"), F.lit(" "), month_name(date_col), F.lit("_"),
                        F.date_format(sweep_col, "yyyyMMdd"))
    raise ValueError(f"unknown label style {style!r}")


def audit_time(as_of=None) -> Column:
    """The clock of a run: a fixed ``as_of`` when given (reruns and tests), else the local time."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of).cast("timestamp_ntz")
