"""Ledger entries of the revenue-share reports, read from the system that owns them.

With a JDBC ``url`` both tables are read from that database in parallel id
ranges; otherwise they are read from the Parquet folder.  The join to the
report configuration then runs in Spark either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.operators.relational import broadcast_if_small
from cardsweep.sources.remote import scan_remote
from cardsweep.sources.tables import Tables


def ledger_with_reports(ledger: DataFrame, reports: DataFrame) -> DataFrame:
    """Each ledger entry with its report's account, name and flags; entries of unknown reports are kept."""
    dims = broadcast_if_small(reports.select("report_id", "account_id", "report_name", "active", "deleted"))
    return ledger.join(dims, "report_id", "left").select(
        "transaction_id", "report_id", "account_id", "report_name", "transaction_date", "trans_by",
        "outstanding_balance", "active", "deleted")


def remote_table_scan(spark: SparkSession, source_dir: str, url: str | None = None,
                      properties: dict | None = None, num_partitions: int = 16) -> DataFrame:
    """Ledger entries joined to their reports; the ledger is read in ``transaction_id`` ranges over JDBC when ``url`` is set."""
    if url:
        ledger = scan_remote(spark, url, "ledger_entries", "transaction_id", num_partitions=num_partitions,
                             properties=properties)
        reports = spark.read.jdbc(url, "report_configs", properties=properties or {})
    else:
        t = Tables(spark, source_dir)
        ledger, reports = t["ledger_entries"], t["report_configs"]
    return ledger_with_reports(ledger, reports).withColumn("outstanding_balance",
                                                           F.col("outstanding_balance").cast("decimal(19,4)"))
