"""The month-end close end to end, its rerun, and the ledger lookup."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from cardsweep.plans import month_end, remote_lookup
from cardsweep.sources.sinks import read_csv
from tests.helpers import assert_same_rows, normalized


def test_month_end_manifest_and_rerun(spark, sf001, out_dir):
    first = month_end.run_month_end(spark, sf001, out_dir, as_of=dt.datetime(2021, 5, 15, 6))
    assert_same_rows(first, sf001, "month_end_close")
    first_rows = normalized(map(tuple, first.collect()))
    n_pages = first.where(F.col("sheet_name").startswith("CARD_DETAIL_")).count()
    month = os.path.join(out_dir, "32021")
    assert os.path.isdir(os.path.join(month, "payables"))
    payables = read_csv(spark, os.path.join(month, "payables"))
    assert "currency_code" in payables.columns
    # Unmapped currencies stay empty strings in the file, not NULL.
    assert payables.where(F.col("currency_code").isNull()).count() == 0
    settlement = read_csv(spark, os.path.join(month, "sheets", "Client_Breakage"))
    assert "report_id" not in settlement.columns and "row_no" not in settlement.columns
    appended = spark.read.parquet(os.path.join(out_dir, "appended", "monthly_totals"))
    n = appended.count()
    assert n > 0
    again = month_end.run_month_end(spark, sf001, out_dir, as_of=dt.datetime(2021, 5, 16, 6))
    assert normalized(map(tuple, again.collect())) == first_rows
    assert spark.read.parquet(os.path.join(out_dir, "appended", "monthly_totals")).count() == n
    pages = glob.glob(os.path.join(month, "card_pages", "page_name=*"))
    assert len(pages) == n_pages
    # The pages hold the card holders' identifier, which is for the owner of the folder alone.
    assert os.stat(os.path.join(month, "card_pages")).st_mode & 0o077 == 0


def test_remote_table_scan_local(spark, sf001):
    assert_same_rows(remote_lookup.remote_table_scan(spark, sf001), sf001, "remote_table_scan")


def test_sorted_sheet_parts_concatenate_in_order(spark, out_dir):
    import csv

    from cardsweep.sources.sinks import export_report

    rows = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("row_no"),
                                    F.concat(F.lit("r"), F.col("id").cast("string")).alias("label")).repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        manifest = export_report(spark, [("Sheet", rows, "row_no", [])], os.path.join(out_dir, "sheets"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted(glob.glob(os.path.join(out_dir, "sheets", "Sheet", "part-*.csv")))
    assert len(files) > 1
    seen = []
    for path in files:
        with open(path, newline="", encoding="utf-8") as fh:
            seen += [int(r["row_no"]) for r in csv.DictReader(fh)]
    assert seen == list(range(5000))
    assert manifest.collect()[0]["row_count"] == 5000


def test_month_without_cards(spark, sf0001, out_dir):
    out = month_end.run_month_end(spark, sf0001, out_dir, run_date=dt.date(2021, 10, 15)).collect()
    assert [(r.position, r.sheet_name) for r in out] == list(enumerate(month_end.SHEETS, 1))


def test_backfill_appends_once(spark, sf0001, out_dir):
    from cardsweep.plans import program_sheet
    assert program_sheet.backfill_monthly_totals(spark, sf0001, out_dir=out_dir).count() > 0
    assert program_sheet.backfill_monthly_totals(spark, sf0001, out_dir=out_dir).count() == 0
