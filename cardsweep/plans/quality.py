"""Duplicate checks on the fact tables the sheets add up."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.operators.relational import broadcast_if_small
from cardsweep.plans.program_sheet import dimension_keys
from cardsweep.sources.tables import Tables


def repeated_keys(df: DataFrame, keys: list[str], spread: dict[str, str] | None = None) -> DataFrame:
    """Keys held by more than one row: their row count and number of distinct versions (NULLs equal).

    The repeated keys are found first, from the key columns alone, so only
    their rows are compared as a whole.
    """
    repeated = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
                .select(*[F.col(k).alias(f"_{k}") for k in keys]))
    df = df.join(repeated, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_semi")
    whole = F.struct(*[F.col(c) for c in df.columns])
    aggs = [F.count(F.lit(1)).alias("row_count"), F.count_distinct(whole).alias("variant_count")]
    for name, col in (spread or {}).items():
        aggs.append((F.max(col) - F.min(col)).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def monthly_totals_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Program-months with more than one totals row, which would double the program sheet."""
    df = Tables(spark, source_dir)["monthly_totals"]
    return repeated_keys(df, ["client_id", "subprogram_id", "month_year"], {"cards_spread": "total_cards"})


def report_summary_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report-months with more than one settlement summary."""
    return repeated_keys(Tables(spark, source_dir)["report_summaries"], ["report_id", "month_year"])


def report_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals and settlement summaries that the month-end sheets leave out or show more than once.

    Each source row is listed on its own, with how often its sheet shows it
    and why that is not once.
    """
    t = Tables(spark, source_dir)
    keys = dimension_keys(t["program_clients"]).where("client_id IS NOT NULL AND subprogram_id IS NOT NULL")
    programs = keys.groupBy("client_id", "subprogram_id").agg(F.count(F.lit(1)).alias("times_shown"))
    shown = F.coalesce("times_shown", F.lit(0))
    totals = (t["monthly_totals"].join(broadcast_if_small(programs), ["client_id", "subprogram_id"], "left")
              .where(shown != 1).select(
                  F.lit("programs").alias("sheet"), "month_year", "client_id", "subprogram_id",
                  F.lit(None).cast("string").alias("report_id"),
                  F.when(shown == 0, "no program").otherwise("repeated program").alias("reason"),
                  shown.alias("times_shown"), F.col("breakage").alias("amount")))

    live = F.coalesce(F.col("active") & ~F.col("deleted"), F.lit(False)).alias("live")
    accounts = t["billing_accounts"].select("account_id", F.lit(True).alias("billed"))
    reports = (t["report_configs"].select("report_id", "account_id", live)
               .join(broadcast_if_small(accounts), "account_id", "left").select("report_id", "live", "billed"))
    reason = (F.when(F.col("live").isNull(), "no report").when(~F.col("live"), "inactive report")
              .when(F.col("billed").isNull(), "no account"))
    summaries = (t["report_summaries"].join(broadcast_if_small(reports), "report_id", "left")
                 .select(F.lit("settlement").alias("sheet"), "month_year", F.lit(None).cast("long").alias("client_id"),
                         F.lit(None).cast("long").alias("subprogram_id"), "report_id", reason.alias("reason"),
                         F.lit(0).cast("long").alias("times_shown"), F.col("breakage_owed").alias("amount"))
                 .where("reason IS NOT NULL"))
    return totals.unionByName(summaries)
