"""Settlement, payments and the accounting export against reference SQL, plus hand-worked cases."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardsweep.plans import settlement


def test_carried_balance_example(spark):
    # Made-up ledger: two automatic entries on 08-31, a manual and a late automatic one on 09-01.
    rows = [(1, "R1", dt.datetime(2020, 8, 31, 9), "Auto", Decimal("40")),
            (2, "R1", dt.datetime(2020, 8, 31, 9), "Auto", Decimal("70")),
            (3, "R1", dt.datetime(2020, 9, 1), "Manual", Decimal("90")),
            (4, "R1", dt.datetime(2020, 9, 1, 10), "Auto", Decimal("99"))]
    ledger = spark.createDataFrame(rows, "transaction_id long, report_id string, transaction_date timestamp_ntz, "
                                         "trans_by string, outstanding_balance decimal(19,4)")
    out = settlement.balance_asof(ledger, dt.datetime(2020, 9, 1)).collect()
    assert [(r.transaction_id, r.carried) for r in out] == [(2, Decimal("-70.0000"))]
    targets = spark.createDataFrame([("R1", 92020), ("R1", 102020)], "report_id string, month_year int")
    many = {r.month_year: r.previous_negative for r in settlement.balances_at_month_starts(ledger, targets).collect()}
    assert many == {92020: Decimal("-70.0000"), 102020: Decimal("-99.0000")}


def test_payable_types_never_net(spark):
    base = spark.createDataFrame(
        [(92020, "A1", "v1", "USD", Decimal(x) if x is not None else None) for x in ["10", "5", "-3", "0", None]],
        "month_year int, account_id string, vendor_code string, currency string, current_month_breakage decimal(19,4)")
    out = sorted((r.type, r.purchases, r.doc_date, r.currency_code) for r in settlement.payable_rows(base).collect())
    assert out == [("CREDIT MEMO", Decimal("3.0000"), "09302020", "Z-US$"), ("INVOICE", Decimal("15.0000"), "09302020", "Z-US$")]


def test_owed_filter_keeps_null(spark):
    base = spark.createDataFrame(
        [(1, "A", "c", "r", "USD", Decimal(x) if x is not None else None, "w") for x in ["5", "0", "-1", None]],
        "month_year int, account_id string, company_name string, report_name string, currency string, "
        "breakage_owed decimal(19,4), remittance string")
    owed = sorted((r.breakage_owed for r in settlement.payment_rows(base).collect()), key=lambda v: (v is not None, v))
    assert owed == [None, Decimal("5.0000")]


def test_settlement_percent_rules(spark):
    from cardsweep.functions.money import month_percent, settlement_percent, to_date_percent
    df = spark.createDataFrame([(Decimal("2"), Decimal("3")), (Decimal("2"), Decimal("0"))], "p decimal(19,4), w decimal(19,4)")
    got = df.select(month_percent(F.col("p"), F.col("w")), to_date_percent(F.col("p"), F.col("w")),
                    settlement_percent(F.col("p"), F.col("w"))).collect()
    assert [tuple(r) for r in got] == [(Decimal("66.67"), Decimal("67.00"), Decimal("66.66")), (None, None, Decimal("0.00"))]


def test_percents_of_extreme_amounts(spark):
    from cardsweep.functions.money import settlement_percent, to_date_percent
    df = spark.createDataFrame([(Decimal("1000000.0000"), Decimal("10000000000.0001")), (Decimal("-2"), Decimal("3")),
                                (Decimal("1500000"), Decimal("1"))], "p decimal(19,4), w decimal(19,4)")
    got = df.select(settlement_percent(F.col("p"), F.col("w")), to_date_percent(F.col("p"), F.col("w"))).collect()
    assert got[0][0] == Decimal("0.00") and got[1][0] == Decimal("-66.66") and got[2][1] == Decimal("150000000.00")


def test_payables_are_one_file(spark, sf001, out_dir):
    from cardsweep.plans import settlement
    rows = settlement.payables_export(spark, sf001, out_dir=out_dir)
    assert len(glob.glob(f"{out_dir}/*/payables/part-*.csv")) == 1
    assert spark.read.option("header", True).option("multiLine", True).csv(f"{out_dir}/*/payables").count() == rows.count()
