"""Calendar boundaries of dates, for prior-period logic of migrated data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {"day": "DD", "month": "MM", "quarter": "QUARTER", "year": "YEAR"}


def shift_period(col: Column, unit: str = "month", offset: int = 0, offset_unit: str = "day") -> Column:
    """Truncate a date to ``unit`` and shift it by ``offset`` days or months.

    The offset unit is explicit: "start of month minus one" is a day in one
    dialect and a month in another, so the caller says which it means.
    """
    start = col.cast("date") if unit == "day" else F.trunc(col, _UNITS[unit])
    if offset == 0:
        return start
    if offset_unit == "day":
        return F.date_add(start, offset)
    if offset_unit == "month":
        return F.add_months(start, offset)
    raise ValueError(f"offset_unit must be 'day' or 'month', not {offset_unit!r}")
