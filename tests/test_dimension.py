"""Dimension load: the day's file, staging, new keys, NOT IN, sync, checks and the streaming sync."""

from __future__ import annotations

import datetime as dt
import os
import re
import shutil

import pytest

from cardsweep.plans import calendar
from cardsweep.sources.tables import SCHEMAS
from tests.helpers import assert_same_rows


def test_reporting_periods(spark, sf001):
    assert_same_rows(calendar.reporting_periods(spark, sf001), sf001, "reporting_periods")
    df = spark.createDataFrame([(dt.date(2021, 1, 31),), (dt.date(2020, 4, 1),)], "run_date date")
    got = {r.run_date: r for r in calendar.periods_of(df).collect()}
    a = got[dt.date(2021, 1, 31)]
    assert (a.period_start, a.period_end, a.sweep_date, a.period_key, a.month_label, a.run_label) == (
        dt.date(2020, 11, 1), dt.datetime(2020, 11, 30, 23, 59, 59), dt.date(2021, 1, 3), 112020, "November2020",
        "2020 November_20210103")
    assert got[dt.date(2020, 4, 1)].period_end.date() == dt.date(2020, 2, 29)


def _import_folder(spark, root, files):
    """Made-up import files: one Parquet file per day under ``root``, plus headers and a dimension."""
    headers, dim = [], [("1", "10", "USD", "Old"), ("002", " 20", "EUR", "Two"), (None, None, "GBP", "Null key")]
    for n, (header_id, day, rows) in enumerate(files):
        headers.append((header_id, dt.datetime.combine(day, dt.time(n % 3)), f"f{n}", len(rows), None))
        recs = [(header_id * 100 + i, header_id, c, name, s, cur, f"P{c}{s}", *([None] * 8), None)
                for i, (c, s, cur, name) in enumerate(rows)]
        spark.createDataFrame(recs, SCHEMAS["profile_records"]).coalesce(1).write.parquet(
            os.path.join(root, f"part{n}"))
        part = os.path.join(root, f"part{n}")
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.rename(os.path.join(part, f), os.path.join(root, f"profile_records_{n:03d}.parquet"))
    spark.createDataFrame(headers, SCHEMAS["import_headers"]).coalesce(1).write.parquet(
        os.path.join(root, "import_headers.parquet"))
    spark.createDataFrame(dim, SCHEMAS["program_clients"]).coalesce(1).write.parquet(
        os.path.join(root, "program_clients.parquet"))


FILES = [
    (1, dt.date(2021, 1, 1), [(1, 11, "CAD", "A"), (1, 11, "CAD", "B"), (3, 30, None, "C")]),
    (2, dt.date(2021, 1, 2), [(3, 30, "USD", "C2"), (2, 21, "EUR", None)]),
    (4, dt.date(2021, 1, 2), [(5, 50, "JPY", "rerun wins")]),
    (3, dt.date(2021, 1, 3), [(1, 12, "GBP", "Z"), (2, 20, "CHF", "T")]),
]
