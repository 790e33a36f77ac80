"""Load all outstanding import files into the client dimension, and log what each day's load changed.

Days are loaded in order, each on the result of the day before.  The chain is
computed for all days at once: a client has one name after each day whose file
holds it, so a row's name before a load is that of the client's previous day,
or the row's own before the client's first.  Runs carry on from the last
committed dimension and load only later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.operators.relational import broadcast_if_small
from cardsweep.plans.dimension import (DIMENSION_COLUMNS, batch_rows, chosen_files, client_names, insert_and_refresh,
                                       key_choices)
from cardsweep.plans.program_sheet import dimension_keys
from cardsweep.session import new_output
from cardsweep.sources.snapshots import SnapshotStore, staged
from cardsweep.sources.tables import Tables

LOG_COLUMNS = ["work_date", "header_id", "change", "client_id", "subprogram_id", "currency", "old_name", "new_name"]


def first_appearances(rows: DataFrame) -> DataFrame:
    """Per (client, subprogram) the first day with it, that day's file, and the currency to insert."""
    first = F.min(F.struct("work_date", "header_id", "currency")).alias("_first")
    return (key_choices(rows, "work_date", "header_id").groupBy("client_id", "subprogram_id").agg(first)
            .select("client_id", "subprogram_id", "_first.*"))


def names_by_day(rows: DataFrame) -> DataFrame:
    """Each client's name after every day whose file holds it, with the name of its previous such day."""
    days = Window.partitionBy("client_id").orderBy("work_date")
    return client_names(rows, "work_date", "header_id").withColumns(
        {"previous": F.lag("client_name").over(days), "day": F.row_number().over(days)})


def dimension_changes(base: DataFrame, first: DataFrame, names: DataFrame) -> DataFrame:
    """One row per dimension row that a day's load inserted or renamed.

    ``base`` is the dimension before the first day; ``first`` holds the new
    keys of ``first_appearances``, ``names`` comes from ``names_by_day``.
    """
    names = names.withColumnRenamed("client_name", "new_name")
    inserted = first.join(names.select("client_id", "work_date", "new_name"), ["client_id", "work_date"]).withColumns(
        {"change": F.lit("insert"), "old_name": F.lit(None).cast("string")})
    present = base.select(*DIMENSION_COLUMNS, F.lit(None).cast("date").alias("since")).unionByName(
        first.select("client_id", "subprogram_id", "currency", F.lit(None).cast("string").alias("client_name"),
                     F.col("work_date").alias("since")))
    before = F.when(F.col("day") == 1, F.col("client_name")).otherwise(F.col("previous"))
    # A client's unchanged later days change none of its rows, so they need not meet them.
    telling = names.where((F.col("day") == 1) | ~F.col("previous").eqNullSafe(F.col("new_name")))
    renamed = (present.join(telling, "client_id").where("since IS NULL OR work_date > since")
               .withColumns({"change": F.lit("rename"), "old_name": before})
               .where(~F.col("old_name").eqNullSafe(F.col("new_name"))))
    return inserted.select(*LOG_COLUMNS).unionByName(renamed.select(*LOG_COLUMNS))


def client_program_change_log(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every import day later than the last loaded one, and return the log of all loads.

    ``out_dir`` keeps the dimension and the log; without one the run loads all
    days into a new folder of the shared output folder.  Both are committed
    together, so a failed run can simply be started again.
    """
    store = SnapshotStore(spark, out_dir or new_output(spark, "client_program_changes"))
    t = Tables(spark, source_dir)
    files = chosen_files(t["import_headers"])
    loaded_to = store.loaded_to()
    if loaded_to is not None:
        files = files.where(F.col("work_date") > F.lit(loaded_to).cast("date"))
    last = files.agg(F.max("work_date")).first()[0]
    if last is not None:
        base = store.latest("dimension")
        base = dimension_keys(t["program_clients"]).select(*DIMENSION_COLUMNS) if base is None else base
        rows = batch_rows(t["profile_records"].join(broadcast_if_small(files), "header_id"))
        known = base.select("client_id", "subprogram_id").where("client_id IS NOT NULL AND subprogram_id IS NOT NULL")
        with staged(first_appearances(rows).join(known, ["client_id", "subprogram_id"], "left_anti")) as first, \
                staged(names_by_day(rows)) as names:
            latest = names.groupBy("client_id").agg(F.max_by("client_name", "work_date").alias("client_name"))
            store.commit({"log": dimension_changes(base, first, names),
                          "dimension": insert_and_refresh(base, first.withColumn("client_name", F.lit(None).cast("string")),
                                                          latest)}, loaded_to=last.isoformat())
    log = store.every("log")
    return spark.createDataFrame([], "work_date date, header_id long, change string, client_id long, subprogram_id long, "
                                     "currency string, old_name string, new_name string") if log is None else log
