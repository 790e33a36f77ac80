"""Revenue-share settlement: the settlement and payments sheets and the accounting export.

All three start from the same base: the month's report summaries joined to
their active, undeleted report and to the billed account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_CONFIG, DEFAULT_RUN_DATE, CloseConfig
from cardsweep.functions.money import (MONEY_TYPE, average, conditional_tax, money, retained_share,
                                       settlement_percent, share_label, signed_amount)
from cardsweep.functions.periods import ReportPeriod, key_month_start, key_ordinal, reporting_period
from cardsweep.functions.text import format_date, map_codes, normalized_code
from cardsweep.operators.relational import broadcast_if_small, delete_where, latest_row
from cardsweep.operators.reporting import layout_report, subtotals
from cardsweep.session import checkpoint_root, new_output
from cardsweep.sources.sinks import export_single_csv
from cardsweep.sources.store import AppendStore
from cardsweep.sources.tables import SCHEMAS, Tables

SUMMARY_FIGURES = ["total_cards", "total_load", "total_breakage", "shared_reissue_count", "shared_reissue_total",
                   "card_fee", "unfunded_card_fee", "client_reissue_count", "client_reissue_total", "adjustments",
                   "current_month_breakage", "breakage_owed"]


def active_reports(t: Tables) -> DataFrame:
    """Reports that are active and not deleted; a NULL flag does not qualify."""
    return t["report_configs"].where((F.col("active") == F.lit(True)) & (F.col("deleted") == F.lit(False)))


def payments_base(t: Tables, month_key: int | None = None) -> DataFrame:
    """Summaries of one month (all months if ``month_key`` is None) with report and account.

    Reports and accounts are dimensions, broadcast after a size check; the
    summaries are scanned with the month pushed into the Parquet reader.
    Repeated summaries give repeated rows.
    """
    summaries = t["report_summaries"]
    if month_key is not None:
        summaries = summaries.where(F.col("month_year") == F.lit(month_key))
    reports = active_reports(t).select("report_id", "account_id", "report_name", "vendor_code", "remittance",
                                       "client_share")
    accounts = t["billing_accounts"].select("account_id", "company_name")
    return (summaries.join(broadcast_if_small(reports), "report_id", "inner")
            .join(broadcast_if_small(accounts), "account_id", "inner"))


# Payments sheet ------------------------------------------------------------

PAYMENT_COLUMNS = ["account_id", "company_name", "report_name", "currency", "breakage_owed", "remittance"]


def payment_rows(base: DataFrame) -> DataFrame:
    """What each report is owed; amounts of zero or less are removed, NULL amounts stay."""
    rows = delete_where(base, F.col("breakage_owed") <= 0)
    return rows.select("month_year", "account_id", F.upper("company_name").alias("company_name"),
                       F.upper("report_name").alias("report_name"), "currency", "breakage_owed",
                       F.upper("remittance").alias("remittance"))


def build_payments_report(t: Tables, period: ReportPeriod, base: DataFrame | None = None) -> DataFrame:
    """``base``: the month's ``payments_base`` when the caller already built it."""
    base = payments_base(t, period.key) if base is None else base
    return payment_rows(base).select(*PAYMENT_COLUMNS)


def payments_report(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Payments sheet: amounts owed per active report for the report month."""
    return build_payments_report(Tables(spark, source_dir), reporting_period(run_date))


def payments_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payments sheet of every month with summaries, in one pass."""
    return payment_rows(payments_base(Tables(spark, source_dir))).select("month_year", *PAYMENT_COLUMNS)


# Accounting export -----------------------------------------------------------

PAYABLE_COLUMNS = ["type", "doc_number", "doc_date", "description", "vendor_id", "shipping_method", "purchases",
                   "currency_code"]
PAYABLE_ORDER = ["type", "doc_number", "vendor_id", "currency_code"]


def payable_rows(base: DataFrame, config: CloseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Invoices for positive month breakage, credit memos for negative, per month.

    The document date is the last day of the row's month; absolute amounts
    are summed per (month, type, document, vendor, currency code), so the two
    types never net.  Zero and NULL amounts are dropped.
    """
    amount = F.col("current_month_breakage")
    doc_date = format_date(F.last_day(key_month_start(F.col("month_year"))), "mmddyyyy")
    doc = F.concat(doc_date, F.lit(" "), F.col("account_id"), F.lit(" "), F.col("currency"))
    lines = base.where(amount != 0).select(
        "month_year",
        F.when(amount > 0, F.lit("INVOICE")).otherwise(F.lit("CREDIT MEMO")).alias("type"),
        doc.alias("doc_number"), doc_date.alias("doc_date"),
        F.upper("vendor_code").alias("vendor_id"),
        map_codes(F.col("currency"), config.currency_codes).alias("currency_code"),
        signed_amount(amount, "+").alias("amount"))
    return (lines.groupBy("month_year", "type", "doc_number", "vendor_id", "currency_code")
            .agg(F.max("doc_date").alias("doc_date"), F.sum("amount").cast(MONEY_TYPE).alias("purchases"))
            .select("month_year", "type", "doc_number", "doc_date", F.col("doc_number").alias("description"),
                    "vendor_id", F.lit(config.shipping_method).alias("shipping_method"), "purchases",
                    "currency_code"))


def build_payables_export(t: Tables, period: ReportPeriod, config: CloseConfig = DEFAULT_CONFIG,
                          base: DataFrame | None = None) -> DataFrame:
    """``base``: the month's ``payments_base`` when the caller already built it."""
    base = payments_base(t, period.key) if base is None else base
    return payable_rows(base, config).select(*PAYABLE_COLUMNS)


def payables_export(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                    out_dir: str | None = None) -> DataFrame:
    """Accounting export for the report month: invoices and credit memos per document.

    The rows are also written as one CSV file below ``out_dir``, by default a
    new folder of the shared output folder.
    """
    period = reporting_period(run_date)
    rows = build_payables_export(Tables(spark, source_dir), period)
    export_single_csv(rows, f"{out_dir or new_output(spark, 'payables')}/{period.key}/payables", PAYABLE_ORDER)
    return rows


def payables_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accounting export of every month with summaries; months never merge."""
    return payable_rows(payments_base(Tables(spark, source_dir))).select("month_year", *PAYABLE_COLUMNS)


# Ledger balances ---------------------------------------------------------------


def automatic_entries(ledger: DataFrame) -> DataFrame:
    """Ledger postings made by the automatic process (poster compared trimmed, upper-cased)."""
    return ledger.where(normalized_code(F.col("trans_by")) == F.lit("AUTO"))


def balance_asof(ledger: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Each report's last automatic entry at or before ``cutoff`` (date, then id), with the carried negative."""
    eligible = automatic_entries(ledger).where(F.col("transaction_date") <= F.lit(cutoff)).select(
        "report_id", "transaction_date", "transaction_id", "outstanding_balance")
    last = latest_row(eligible, ["report_id"], ["transaction_date", "transaction_id"])
    return last.withColumn("carried", signed_amount(F.col("outstanding_balance"), "-").cast(MONEY_TYPE))


def ledger_balance_asof(spark: SparkSession, source_dir: str,
                        cutoff: dt.datetime = dt.datetime(2021, 3, 1)) -> DataFrame:
    """Last automatic ledger balance per report at or before the cutoff."""
    out = balance_asof(Tables(spark, source_dir)["ledger_entries"], cutoff)
    return out.select("report_id", "transaction_id", "transaction_date", "outstanding_balance", "carried")


def balances_at_month_starts(ledger: DataFrame, targets: DataFrame) -> DataFrame:
    """Carried negative per (report_id, month_year) target, taken at the month's first instant.

    Entries are first reduced to the last one per report and "effective
    month" (the first month start at or after the entry), then one running
    maximum per report over its months attaches the latest entry to every
    target.  Work per report grows with its months, never with pairs of rows.
    """
    ts = F.col("transaction_date")
    month_ord = (F.year(ts) * 12 + F.month(ts) - 1)
    effective = F.when(ts == F.trunc(ts, "MM").cast("timestamp_ntz"), month_ord).otherwise(month_ord + 1)
    entries = (automatic_entries(ledger)
               .select("report_id", effective.alias("_ord"),
                       F.struct("transaction_date", "transaction_id", "outstanding_balance").alias("_entry"))
               .groupBy("report_id", "_ord").agg(F.max("_entry").alias("_entry"))
               .withColumn("_target", F.lit(0)).withColumn("month_year", F.lit(None).cast("int")))
    wanted = (targets.select("report_id", "month_year").distinct()
              .select("report_id", key_ordinal(F.col("month_year")).alias("_ord"),
                      F.lit(None).cast(entries.schema["_entry"].dataType).alias("_entry"),
                      F.lit(1).alias("_target"), "month_year"))
    w = Window.partitionBy("report_id").orderBy("_ord", "_target").rowsBetween(Window.unboundedPreceding, 0)
    found = (entries.unionByName(wanted).withColumn("_last", F.max("_entry").over(w))
             .where(F.col("_target") == 1))
    return found.select("report_id", "month_year",
                        signed_amount(F.col("_last.outstanding_balance"), "-").cast(MONEY_TYPE).alias("previous_negative"))


# Settlement sheet ------------------------------------------------------------------

SETTLEMENT_COLUMNS = ["account_id", "company_name", "report_name", "client_ids", "client_names", "currency",
                      "total_cards", "total_load", "avg_load", "total_breakage", "breakage_pct", "vat_tax",
                      "shared_reissue_count", "shared_reissue_total", "net_retained", "share_label", "card_fee",
                      "unfunded_card_fee", "client_reissue_count", "client_reissue_total", "adjustments",
                      "current_month_breakage", "previous_negative", "breakage_owed", "report_id"]
SETTLEMENT_TOTALS = ["total_cards", "total_load", "total_breakage", "vat_tax", "shared_reissue_count",
                     "shared_reissue_total", "net_retained", "card_fee", "unfunded_card_fee", "client_reissue_count",
                     "client_reissue_total", "adjustments", "current_month_breakage", "previous_negative",
                     "breakage_owed"]
# Order of detail rows: account and report, then the figures so repeated keys sort the same every run.
SETTLEMENT_ORDER = ["account_id", "report_id", "currency", "client_ids", "client_names", "total_cards", "total_load",
                    "total_breakage", "current_month_breakage", "breakage_owed"]


def settlement_rows(base: DataFrame, carried: DataFrame, config: CloseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per summary row: names upper-cased, averages, percent, tax, retained share and carried balance."""
    rows = base.join(carried, ["report_id", "month_year"], "left")
    return rows.select(
        "month_year", "account_id", F.upper("company_name").alias("company_name"),
        F.upper("report_name").alias("report_name"), "client_ids", F.upper("client_names").alias("client_names"),
        "currency", "total_cards", "total_load",
        average(F.col("total_load"), F.col("total_cards"), on_zero=F.lit(0)).alias("avg_load"),
        "total_breakage",
        settlement_percent(F.col("total_breakage"), F.col("total_load")).alias("breakage_pct"),
        conditional_tax(F.col("total_breakage"), F.col("currency"), config.tax_rates).alias("vat_tax"),
        "shared_reissue_count", "shared_reissue_total",
        retained_share(F.col("total_breakage"), F.col("shared_reissue_total"), F.col("client_share")).alias("net_retained"),
        share_label(F.col("client_share")).alias("share_label"),
        "card_fee", "unfunded_card_fee", "client_reissue_count", "client_reissue_total", "adjustments",
        "current_month_breakage", money(F.col("previous_negative")).alias("previous_negative"), "breakage_owed",
        "report_id")


def build_settlement_report(t: Tables, period: ReportPeriod, config: CloseConfig = DEFAULT_CONFIG,
                            base: DataFrame | None = None) -> DataFrame:
    """``base``: the month's ``payments_base`` when the caller already built it."""
    base = payments_base(t, period.key) if base is None else base
    carried = (balance_asof(t["ledger_entries"], period.start_instant)
               .select("report_id", F.lit(period.key).alias("month_year"), F.col("carried").alias("previous_negative")))
    detail = settlement_rows(base, carried, config).drop("month_year")
    totals = subtotals(detail.withColumn("currency", normalized_code(F.col("currency"))), ["currency"],
                       SETTLEMENT_TOTALS, "account_id")
    sheet = layout_report(detail, totals, SETTLEMENT_ORDER, ["currency"])
    return sheet.select("row_no", *SETTLEMENT_COLUMNS)


def settlement_report(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Settlement sheet: per active report the month's figures, a blank row, then totals per currency."""
    return build_settlement_report(Tables(spark, source_dir), reporting_period(run_date))


def settlement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Settlement detail rows of every month with summaries, carried balances per month."""
    t = Tables(spark, source_dir)
    base = payments_base(t)
    carried = balances_at_month_starts(t["ledger_entries"], base)
    return settlement_rows(base, carried).select("month_year", *SETTLEMENT_COLUMNS)


# Summary backfill --------------------------------------------------------------------


def reports_missing_summary(t: Tables, period: ReportPeriod) -> DataFrame:
    """Active, undeleted reports with no summary for the month (report ids compared as stored)."""
    have = t["report_summaries"].where(F.col("month_year") == F.lit(period.key)).select("report_id")
    return (active_reports(t).join(have, "report_id", "left_anti")
            .select("report_id", "account_id", F.lit(period.key).cast("int").alias("month_year")))


def supplied_summaries(missing: DataFrame, computed: DataFrame) -> DataFrame:
    """Rows of the externally computed summaries that belong to the reports still missing one."""
    return computed.join(missing.select("report_id", "month_year"), ["report_id", "month_year"], "left_semi")


def backfill_report_summaries(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                              computed: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Reports without a summary for the report month; their ``computed`` summaries are appended.

    Appended rows are kept below ``out_dir``, where the month-end close and
    later runs find them, so a rerun returns and appends only what is still
    missing.  Without ``computed`` summaries nothing is written.
    """
    t, period, schema = Tables(spark, source_dir), reporting_period(run_date), SCHEMAS["report_summaries"]
    store = AppendStore(spark, f"{out_dir}/appended") if out_dir else None
    if store:
        t = t.with_table("report_summaries", store.combined("report_summaries", t["report_summaries"]))
    missing = reports_missing_summary(t, period)
    if computed is None:
        return missing
    checkpoint_root(spark)
    missing = missing.checkpoint()  # as found before the append
    store = store or AppendStore(spark, f"{new_output(spark, 'report_summaries')}/appended")
    store.append("report_summaries", supplied_summaries(missing, computed), schema)
    return missing
