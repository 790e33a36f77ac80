"""Program sheet, to-date sums and the monthly-totals backfill."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardsweep.functions.periods import reporting_period
from cardsweep.plans import program_sheet
from cardsweep.sources.store import AppendStore
from cardsweep.sources.tables import SCHEMAS, Tables
from tests.helpers import assert_same_rows

QUERIES = {
    "program_breakage_report": program_sheet.program_breakage_report,
    "program_breakage_report_chronological": program_sheet.program_breakage_report_chronological,
    "program_report_history": program_sheet.program_report_history,
    "totals_to_date": program_sheet.totals_to_date_reference_rule,
    "totals_to_date_chronological": program_sheet.totals_to_date_chronological,
    "decode_period_keys": program_sheet.decode_period_keys,
    "program_totals_history": program_sheet.program_totals_history,
    "breakage_reconciliation": program_sheet.breakage_reconciliation,
}


def _totals(spark, rows):
    return spark.createDataFrame([(1, 10, k, None, None, c, Decimal(c), Decimal(c), None) for k, c in rows],
                                 SCHEMAS["monthly_totals"])


def test_to_date_rules_example(spark):
    totals = _totals(spark, [(22019, 1), (112019, 2), (32020, 4), (42020, 8)])
    ref = program_sheet.totals_to_date(totals, ["client_id"], {"c": "total_cards"}, "month_year", 2020, 3)
    chron = program_sheet.totals_to_date(totals, ["client_id"], {"c": "total_cards"}, "month_year", 2020, 3, True)
    assert ref.collect()[0].c == 5 and chron.collect()[0].c == 7


def test_every_month_equals_single_month(spark):
    totals = _totals(spark, [(22019, 1), (112019, 2), (32020, 4), (42020, 8), (122020, 16)])
    for chron in (False, True):
        every = {r.month_year: r.cards_to_date for r in program_sheet.to_date_every_month(totals, chron).collect()}
        for key in (22019, 112019, 32020, 42020, 122020):
            p = reporting_period(dt.date(key % 10000 + (1 if key // 10000 > 10 else 0),
                                         (key // 10000 + 2 - 1) % 12 + 1, 15))
            assert p.key == key
            one = program_sheet.totals_to_date(totals, ["client_id", "subprogram_id"], program_sheet.MEASURES,
                                               "month_year", p.year, p.month, chron).collect()[0]
            assert every[key] == one.cards_to_date


def test_backfill_is_idempotent(spark, sf001, out_dir):
    t = Tables(spark, sf001)
    period = reporting_period(dt.date(2021, 5, 15))
    store = AppendStore(spark, out_dir)
    first = program_sheet.missing_monthly_totals(t, period, dt.datetime(2021, 5, 15, 6))
    n = first.count()
    assert n > 0
    assert set(r.total_cards for r in first.collect()) == {0}
    store.append("monthly_totals", first, SCHEMAS["monthly_totals"])
    t2 = t.with_table("monthly_totals", store.combined("monthly_totals", t["monthly_totals"]))
    assert program_sheet.missing_monthly_totals(t2, period, dt.datetime(2021, 5, 15, 7)).count() == 0


def test_backfill_failing_fetch_raises(spark, sf001):
    t = Tables(spark, sf001)
    broken = spark.sql("SELECT raise_error('upstream fetch failed') AS client_id").selectExpr(
        "CAST(client_id AS bigint) client_id", "1L subprogram_id", "32021 month_year")
    with pytest.raises(Exception, match="upstream fetch failed"):
        program_sheet.missing_monthly_totals(t, reporting_period(dt.date(2021, 5, 15)), dt.datetime(2021, 5, 15),
                                             fetched=broken).collect()


def test_backfill_rows_match_reference_sql(spark, sf001):
    rows = program_sheet.backfill_monthly_totals(spark, sf001)
    assert rows.where("inserted_at IS NULL").count() == 0
    assert_same_rows(rows.drop("inserted_at"), sf001, "backfill_monthly_totals_rows")
