"""The month-end close: backfills first, then every sheet in workbook order and the accounting file.

Outputs of one report month live under ``<out_dir>/<month key>/``; every
write replaces its own folder, so a rerun or a restart after a failure ends
with the same files.  Rows appended by the backfills live under
``<out_dir>/appended`` and are read back together with the source tables, so
a rerun appends nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_CONFIG, DEFAULT_RUN_DATE, CloseConfig
from cardsweep.functions.periods import reporting_period
from cardsweep.plans.card_detail import build_card_detail_report, refresh_card_profiles
from cardsweep.plans.program_sheet import build_program_report, missing_monthly_totals
from cardsweep.plans.settlement import (PAYABLE_ORDER, build_payables_export, build_payments_report, build_settlement_report,
                                        payments_base, reports_missing_summary, supplied_summaries)
from cardsweep.session import output_root
from cardsweep.sources.sinks import export_pages, export_report, export_single_csv, read_csv
from cardsweep.sources.snapshots import staged
from cardsweep.sources.store import AppendStore
from cardsweep.sources.tables import SCHEMAS, Tables

SHEETS = ["All_FIS_Client_IDs", "Client_Breakage", "Payments"]
CARD_SHEET_PREFIX = "CARD_DETAIL_"


def backfill(t: Tables, store: AppendStore, period, as_of: dt.datetime, fetched_totals: DataFrame | None = None,
             computed_summaries: DataFrame | None = None) -> Tables:
    """Append missing monthly totals and supplied summaries; return tables that include them."""
    totals = SCHEMAS["monthly_totals"]
    t = t.with_table("monthly_totals", store.combined("monthly_totals", t["monthly_totals"]))
    store.append("monthly_totals", missing_monthly_totals(t, period, as_of, fetched_totals), totals)
    t = t.with_table("monthly_totals", store.combined("monthly_totals", Tables(t.spark, t.source_dir)["monthly_totals"]))
    summaries = SCHEMAS["report_summaries"]
    t = t.with_table("report_summaries", store.combined("report_summaries", t["report_summaries"]))
    if computed_summaries is not None:
        store.append("report_summaries", supplied_summaries(reports_missing_summary(t, period), computed_summaries),
                     summaries)
        t = t.with_table("report_summaries",
                         store.combined("report_summaries", Tables(t.spark, t.source_dir)["report_summaries"]))
    return t


def run_month_end(spark: SparkSession, source_dir: str, out_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                  as_of: dt.datetime | None = None, fetched_totals: DataFrame | None = None,
                  computed_summaries: DataFrame | None = None, config: CloseConfig = DEFAULT_CONFIG,
                  profile_dir: str | None = None) -> DataFrame:
    """Run the close for the report month of ``run_date`` and return the workbook manifest as written.

    ``profile_dir`` keeps the cards' newest profiles from close to close (see ``card_detail_report``).
    """
    period = reporting_period(run_date, config)
    root = out_dir.rstrip("/")
    store = AppendStore(spark, f"{root}/appended")
    t = backfill(Tables(spark, source_dir), store, period, as_of or dt.datetime.now().replace(microsecond=0),
                 fetched_totals, computed_summaries)
    month = f"{root}/{period.key}"

    profiles = refresh_card_profiles(spark, source_dir, profile_dir) if profile_dir else None
    detail = build_card_detail_report(t, period, config, profiles)
    export_pages(detail, f"{month}/card_pages", "page_name", ["client_name", "row_id"], drop=["row_id"])
    # One base (summaries with report and account), computed once for the three outputs.
    with staged(payments_base(t, period.key)) as base:
        settlement = build_settlement_report(t, period, config, base).withColumn(
            "client_names", F.left(F.col("client_names"), F.lit(config.sheet_name_limit)))
        sheets = export_report(spark, [
            (SHEETS[0], build_program_report(t, period), "row_no", ["row_no"]),
            (SHEETS[1], settlement, "row_no", ["row_no", "report_id"]),
            (SHEETS[2], build_payments_report(t, period, base), None, []),
        ], f"{month}/sheets")
        export_single_csv(build_payables_export(t, period, config, base), f"{month}/payables", PAYABLE_ORDER)

    # Column types are not inferred, so a month without cards reads as no pages.
    page_columns = ", ".join(f"`{c}` string" for c in detail.columns if c != "row_id")
    pages = (read_csv(spark, f"{month}/card_pages", page_columns).groupBy("page_name")
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(0).alias("_group"), F.col("page_name").alias("_key"),
                     F.concat(F.lit(CARD_SHEET_PREFIX), F.col("page_name")).alias("sheet_name"), "row_count"))
    named = sheets.select(F.col("position").alias("_group"), F.lit(None).cast("string").alias("_key"), "sheet_name",
                          "row_count")
    # One row per sheet: the window over the manifest is bounded by the number of pages.
    w = Window.orderBy("_group", "_key")
    manifest = pages.unionByName(named).select(F.row_number().over(w).cast("int").alias("position"), "sheet_name",
                                               F.col("row_count").cast("bigint"))
    manifest.coalesce(1).write.mode("overwrite").parquet(f"{month}/manifest")
    return spark.read.parquet(f"{month}/manifest")


def month_end_close(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Month-end close into the shared work folder; returns the workbook's sheet manifest."""
    tag = hashlib.sha1(source_dir.encode()).hexdigest()[:12]
    return run_month_end(spark, source_dir, output_root(spark, f"month_end/{tag}"), run_date)
