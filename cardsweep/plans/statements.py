"""Statements of the expired cards behind each revenue-share settlement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.functions.text import parse_long, prefix_before
from cardsweep.operators.relational import broadcast_if_small, split_to_rows
from cardsweep.plans.card_detail import cards_with_currency
from cardsweep.plans.settlement import active_reports
from cardsweep.session import new_output
from cardsweep.sources.sinks import replace_output
from cardsweep.sources.tables import Tables

STATEMENT_SCHEMA = ("report_id string, month_year int, account_id string, client_share decimal(5,2), row_id long, "
                    "client_id long, account_ending string, order_id string, currency string, expired_on date, "
                    "value_load decimal(19,4), breakage decimal(19,4)")
STATEMENT_COLUMNS = [part.split()[0] for part in STATEMENT_SCHEMA.split(", ")]


def statement_rows(t: Tables, month_key: int | None = None) -> DataFrame:
    """Per active report and month, the cards that expired with the clients its summaries list.

    A client listed twice, or in repeated summaries, gives its cards once.
    """
    summaries = t["report_summaries"].select("report_id", "month_year", "client_ids")
    if month_key is not None:
        summaries = summaries.where(F.col("month_year") == F.lit(month_key))
    clients = (split_to_rows(summaries, "client_ids")
               .select("report_id", "month_year", parse_long(F.col("item")).alias("client_id"))
               .where("client_id IS NOT NULL").distinct())
    reports = active_reports(t).select("report_id", "account_id", "client_share")
    billed = clients.join(broadcast_if_small(reports), "report_id")
    return cards_with_currency(t, month_key).join(broadcast_if_small(billed), ["month_year", "client_id"]).select(
        "report_id", "month_year", "account_id", "client_share", "row_id", "client_id", "account_ending",
        prefix_before(F.col("address3")).alias("order_id"), "currency", F.to_date("expires_at").alias("expired_on"),
        "value_load", "breakage")


def client_statements(spark: SparkSession, source_dir: str, month_key: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Write one statement per active report and month, and return the written rows.

    Statements lie below ``out_dir`` by month; part files in name order hold a
    statement's cards by client, then row id.  A run for one month, whose
    statements are sent out, gives each report a folder of its own and replaces
    that month's statements only.  A run for all months replaces everything and
    keeps a month's statements one after the other in one folder, as one folder
    for each statement on record would be too many.
    """
    root = out_dir or new_output(spark, "client_statements")
    # Split by range, so the statement of a client with very many cards is written by several tasks.
    order = ["month_year", "report_id", "client_id", "row_id"]
    rows = statement_rows(Tables(spark, source_dir), month_key).repartitionByRange(*order).sortWithinPartitions(*order)
    return replace_output(rows.withColumn("report", F.lit("all") if month_key is None else F.col("report_id")), root, "month", F.col("month_year"), month_key,
                          ["report"], STATEMENT_SCHEMA).select(*STATEMENT_COLUMNS)
