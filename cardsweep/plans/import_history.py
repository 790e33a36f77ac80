"""What the daily imports say over time: client names, and days or files that need a look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.operators.relational import broadcast_if_small
from cardsweep.plans.program_sheet import dimension_keys
from cardsweep.sources.tables import Tables

PROGRAM = ["client_id", "subprogram_id"]


def client_name_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per client and unbroken period of one name, from all import files.

    A day's name is the greatest in its files.  Records are reduced to one
    row per client and day before the windows, which are thus bounded by days.
    """
    t = Tables(spark, source_dir)
    days = broadcast_if_small(t["import_headers"].select("header_id", F.to_date("work_of_date").alias("day")))
    name = F.upper(F.trim("client_name"))
    named = (t["profile_records"].where(F.col("issuer_client_id").isNotNull() & (name != ""))
             .join(days, "header_id").groupBy(F.col("issuer_client_id").alias("client_id"), "day")
             .agg(F.max(name).alias("client_name")))
    in_time = Window.partitionBy("client_id").orderBy("day")
    starts = (named.withColumn("_before", F.lag("client_name").over(in_time))
              .where(~F.col("client_name").eqNullSafe(F.col("_before"))))
    return starts.select("client_id", "client_name", F.col("day").alias("valid_from"),
                         F.date_sub(F.lead("day").over(in_time), 1).alias("valid_to"))


def import_day_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar day: its files, declared and loaded records, and programs the dimension load misses.

    The load reads only a day's last file.  A program is missed if another
    file of the day has it, but neither the dimension nor a file read up to
    that day.
    """
    t = Tables(spark, source_dir)
    headers = t["import_headers"].select("header_id", F.to_date("work_of_date").alias("work_date"), "record_count")
    per_day = headers.groupBy("work_date").agg(
        F.count(F.lit(1)).alias("file_count"), F.max("header_id").alias("used_header_id"),
        F.sum("record_count").alias("declared_records"))
    files = broadcast_if_small(headers.select("header_id", "work_date").join(
        per_day.select("work_date", "used_header_id"), "work_date").select(
        "header_id", "work_date", (F.col("header_id") == F.col("used_header_id")).alias("used")))

    # One row per file and program: what all counts below start from.
    programs = (t["profile_records"].groupBy("header_id", F.col("issuer_client_id").alias("client_id"), "subprogram_id")
                .agg(F.count(F.lit(1)).alias("records")).join(files, "header_id"))
    loaded = programs.groupBy("work_date").agg(
        F.sum("records").alias("loaded_records"), F.sum(F.when(~F.col("used"), F.col("records"))).alias("unused_records"))
    keyed = programs.where(F.col("client_id").isNotNull() & F.col("subprogram_id").isNotNull())
    first_read = keyed.where("used").groupBy(*PROGRAM).agg(F.min("work_date").alias("first_read"))
    missed = (keyed.where("not used").select("work_date", *PROGRAM).distinct()
              .join(dimension_keys(t["program_clients"]).select(*PROGRAM), PROGRAM, "left_anti")
              .join(first_read, PROGRAM, "left")
              .where(F.col("first_read").isNull() | (F.col("first_read") > F.col("work_date")))
              .groupBy("work_date").agg(F.count(F.lit(1)).alias("missed_keys")))

    calendar = (per_day.agg(F.min("work_date").alias("a"), F.max("work_date").alias("b")).where("a is not null")
                .select(F.explode(F.sequence("a", "b")).alias("work_date")))
    counts = ["file_count", "loaded_records", "unused_records", "missed_keys"]
    return (calendar.join(per_day, "work_date", "left").join(loaded, "work_date", "left")
            .join(missed, "work_date", "left").fillna(0, subset=counts)
            .select("work_date", "file_count", "used_header_id", "declared_records", "loaded_records", "unused_records",
                    "missed_keys"))
