"""Report periods of run dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.functions.periods import period_end_col, period_key, period_label, period_start_col, sweep_date_col
from cardsweep.sources.tables import Tables


def periods_of(dates: DataFrame, date_col: str = "run_date") -> DataFrame:
    """Period start and end, sweep date, month key and labels of each run date."""
    d = F.col(date_col)
    start = period_start_col(d)
    return dates.select(
        d.alias("run_date"), start.alias("period_start"), period_end_col(d).alias("period_end"),
        sweep_date_col(d).alias("sweep_date"), period_key(start).alias("period_key"),
        period_label(start).alias("month_label"),
        period_label(start, "run", sweep_date_col(d)).alias("run_label"))


def reporting_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report period of every import work date taken as a run date."""
    dates = Tables(spark, source_dir)["import_headers"].select(F.to_date("work_of_date").alias("run_date")).distinct()
    return periods_of(dates)
