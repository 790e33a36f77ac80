"""Unpaid negative balances carried from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.functions.money import MONEY_TYPE
from cardsweep.functions.periods import key_ordinal
from cardsweep.plans.settlement import balances_at_month_starts
from cardsweep.sources.tables import Tables


def carry_balances(months: DataFrame, opening: DataFrame) -> DataFrame:
    """What each report owes per month when negative amounts are carried on and positive ones paid.

    ``months`` has one row per report_id and month_year with its month_amount;
    ``opening`` gives a balance (previous_negative) at each report's first month.
    A balance is the running sum of all amounts less whatever was paid, and what
    was paid by a month is the highest that the sum has reached above zero.  So
    two running windows give every balance, without a loop over months.
    """
    order = Window.partitionBy("report_id").orderBy("_month")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = months.join(opening, ["report_id", "month_year"], "left").withColumn("_month", key_ordinal(F.col("month_year")))
    start = F.coalesce(F.first("previous_negative").over(so_far), F.lit(0)).cast("decimal(38,4)")
    summed = rows.withColumn("_sum", start + F.sum("month_amount").over(so_far)).withColumn(
        "closing", (F.col("_sum") - F.greatest(F.max("_sum").over(so_far), F.lit(0))).cast(MONEY_TYPE))
    return (summed.withColumn("opening", F.coalesce(F.lag("closing").over(order), start).cast(MONEY_TYPE))
            .withColumn("owed", (F.col("opening") + F.col("month_amount")).cast(MONEY_TYPE))
            .select("report_id", "month_year", "opening", "month_amount", "owed", "closing"))


def roll_forward_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every report's balances, rebuilt from its summaries; repeated equal summaries count once."""
    t = Tables(spark, source_dir)
    months = (t["report_summaries"].distinct().groupBy("report_id", "month_year")
              .agg(F.coalesce(F.sum("current_month_breakage"), F.lit(0)).cast(MONEY_TYPE).alias("month_amount")))
    first = months.groupBy("report_id").agg(F.min_by("month_year", key_ordinal(F.col("month_year"))).alias("month_year"))
    return carry_balances(months, balances_at_month_starts(t["ledger_entries"], first))
