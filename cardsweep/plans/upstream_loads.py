"""Figures computed upstream: loading totals and summaries that are missing, and checking summaries."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.functions.money import MONEY_TYPE
from cardsweep.functions.periods import audit_time
from cardsweep.operators.relational import broadcast_if_small, latest_row, null_safe_on
from cardsweep.plans.settlement import active_reports, balances_at_month_starts
from cardsweep.session import new_output
from cardsweep.sources.store import AppendStore
from cardsweep.sources.tables import SCHEMAS, Tables

TOTAL_KEYS = ["client_id", "subprogram_id", "month_year"]
SUMMARY_KEYS = ["report_id", "month_year"]
#: Amounts that differ by more than this do not add up.
TOLERANCE = Decimal("0.01")


def load_fetched_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """Append the newest fetched totals of every program-month that has none yet, and return them.

    Stored totals stay as they are.  Appended rows are kept below ``out_dir``,
    where ``backfill_monthly_totals`` finds them too, so a rerun with the same
    folder appends nothing.  Without a folder the run gets a new one.
    """
    store = AppendStore(spark, f"{out_dir or new_output(spark, 'monthly_totals')}/appended")
    t, schema = Tables(spark, source_dir), SCHEMAS["monthly_totals"]
    have = store.combined("monthly_totals", t["monthly_totals"]).select(*TOTAL_KEYS)
    newest = latest_row(t["fetched_totals"].drop("fetched_at"), TOTAL_KEYS, ["fetch_row_id"])
    rows = newest.join(have, null_safe_on(newest, have, TOTAL_KEYS), "left_anti")
    return store.append_and_return("monthly_totals", rows.withColumn("inserted_at", audit_time(as_of)), schema)


def load_computed_summaries(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append computed summaries for active reports that lack one, and return the whole summary table.

    Of several summaries for a report and month the one with the greatest id
    is taken.  ``source`` tells loaded rows (``stored``) from added ones
    (``computed``), also on a rerun with the same folder, which adds nothing.
    """
    store = AppendStore(spark, f"{out_dir or new_output(spark, 'report_summaries')}/appended")
    t = Tables(spark, source_dir)
    stored = t["report_summaries"]
    schema = SCHEMAS["computed_summaries"]
    have = stored.select(*SUMMARY_KEYS).union(store.appended("report_summaries", schema).select(*SUMMARY_KEYS))
    wanted = (t["computed_summaries"].join(active_reports(t).select("report_id"), "report_id", "left_semi")
              .join(have, SUMMARY_KEYS, "left_anti"))
    store.append("report_summaries", latest_row(wanted, SUMMARY_KEYS, ["summary_id"]), schema)
    figures = stored.columns
    return stored.select(F.lit("stored").alias("source"), F.lit(None).cast("timestamp_ntz").alias("computed_at"),
                         *figures).union(
        store.appended("report_summaries", schema).select(F.lit("computed"), "computed_at", *figures))


def settlement_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every settlement summary's month and owed amounts against what its own figures give.

    The month amount is the client's share of the breakage kept, less fees,
    reissues and adjustments; the owed amount adds the negative balance
    carried into the month.  Missing deductions count as zero.
    """
    t = Tables(spark, source_dir)
    figures = t["report_summaries"].columns
    rows = t["report_summaries"].select(F.lit("stored").alias("source"), *figures).union(
        t["computed_summaries"].select(F.lit("computed"), *figures))
    shares = broadcast_if_small(t["report_configs"].groupBy("report_id").agg(F.max("client_share").alias("client_share")))
    carried = balances_at_month_starts(t["ledger_entries"], rows)
    rows = rows.join(shares, "report_id", "left").join(carried, SUMMARY_KEYS, "left")

    def or_zero(name: str) -> F.Column:
        return F.coalesce(F.col(name), F.lit(0).cast(MONEY_TYPE))

    month = (F.col("total_breakage") - F.col("shared_reissue_total")) * F.col("client_share") * F.lit(Decimal("0.01"))
    for deduction in ("card_fee", "unfunded_card_fee", "client_reissue_total", "adjustments"):
        month = month - or_zero(deduction)
    rows = (rows.withColumn("expected_month", F.round(month, 4).cast(MONEY_TYPE))
            .withColumn("expected_owed", (F.col("current_month_breakage") + or_zero("previous_negative")).cast(MONEY_TYPE))
            .withColumn("month_gap", (F.col("current_month_breakage") - F.col("expected_month")).cast(MONEY_TYPE))
            .withColumn("owed_gap", (F.col("breakage_owed") - F.col("expected_owed")).cast(MONEY_TYPE)))
    gaps = [F.col("month_gap"), F.col("owed_gap")]
    adds_up = (F.when((F.abs(gaps[0]) > F.lit(TOLERANCE)) | (F.abs(gaps[1]) > F.lit(TOLERANCE)), F.lit(False))
               .when(gaps[0].isNotNull() & gaps[1].isNotNull(), F.lit(True)))
    return rows.select("source", *SUMMARY_KEYS, "client_share", "current_month_breakage", "expected_month", "month_gap",
                       "previous_negative", "breakage_owed", "expected_owed", "owed_gap", adds_up.alias("adds_up"))
