"""Each history restates, for every month K, what the monthly job gives for a run two months after K."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardsweep.functions.periods import period_from_key
from cardsweep.plans import card_detail, program_sheet, settlement
from cardsweep.sources.tables import Tables
from tests.helpers import normalized

MONTHS = [12019, 122019, 62020, 122020, 12021, 32021]


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize("key", MONTHS)
def test_program_history_law(spark, sf001, key):
    period = period_from_key(key)
    assert period.key == key
    history = program_sheet.program_report_history(spark, sf001).where(F.col("month_year") == key).drop("month_year")
    sheet = program_sheet.program_breakage_report(spark, sf001, period.run_date)
    detail = sheet.where(F.col("client_id").isNotNull() & (F.col("client_id") != "Total")).drop("row_no")
    assert _rows(history) == _rows(detail)


@pytest.mark.parametrize("key", MONTHS)
def test_settlement_payments_payables_history_laws(spark, sf001, key):
    run = period_from_key(key).run_date
    sheet = settlement.settlement_report(spark, sf001, run)
    detail = sheet.where(F.col("account_id").isNotNull() & (F.col("account_id") != "Total")).drop("row_no")
    hist = settlement.settlement_history(spark, sf001).where(F.col("month_year") == key).drop("month_year")
    assert _rows(hist) == _rows(detail)
    pay = settlement.payments_history(spark, sf001).where(F.col("month_year") == key).drop("month_year")
    assert _rows(pay) == _rows(settlement.payments_report(spark, sf001, run))
    doc = settlement.payables_history(spark, sf001).where(F.col("month_year") == key).drop("month_year")
    assert _rows(doc) == _rows(settlement.payables_export(spark, sf001, run))


@pytest.mark.parametrize("key", [122019, 12021])
def test_card_history_law(spark, sf001, key):
    run = period_from_key(key).run_date
    hist = card_detail.card_detail_history(spark, sf001).where(F.col("month_year") == key).drop("month_year")
    assert _rows(hist) == _rows(card_detail.card_detail_report(spark, sf001, run))


def test_chronological_law(spark, sf001):
    """Every to-date figure is at least the reference rule's for non-negative inputs; equal in December."""
    for key in (122020, 32021):
        run = period_from_key(key).run_date
        ref = {(r.client_id, r.subprogram_id): r for r in program_sheet.totals_to_date_reference_rule(spark, sf001, run).collect()}
        chron = {(r.client_id, r.subprogram_id): r for r in program_sheet.totals_to_date_chronological(spark, sf001, run).collect()}
        assert set(ref) <= set(chron)
        for k, r in ref.items():
            if key // 10000 == 12:
                assert chron[k].cards_to_date == r.cards_to_date
            else:
                assert chron[k].cards_to_date >= r.cards_to_date


def test_every_card_row_once(spark, sf001):
    hist = card_detail.card_detail_history(spark, sf001)
    n = Tables(spark, sf001)["card_expirations"].count()
    assert hist.count() == n and hist.select("row_id").distinct().count() == n


@pytest.mark.parametrize("key", [122019, 32021])
def test_program_totals_law(spark, sf001, key):
    run = period_from_key(key).run_date
    sheet = program_sheet.program_breakage_report(spark, sf001, run).where(F.col("client_id") == "Total")
    want = sheet.select("currency", *program_sheet.TOTAL_COLUMNS)
    got = program_sheet.program_totals_history(spark, sf001).where(F.col("month_year") == key).drop("month_year", "programs")
    assert _rows(got) == _rows(want)
