"""The program sheet: cards, load and breakage per client program, for the month and to date.

Also the monthly-totals backfill that must run before it, and the restated
history of the sheet for every month at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_RUN_DATE
from cardsweep.functions.money import MONEY_TYPE, average, month_percent, to_date_percent
from cardsweep.functions.periods import ReportPeriod, key_month, key_month_start, key_ordinal, key_year, reporting_period
from cardsweep.functions.text import parse_long
from cardsweep.operators.relational import broadcast_if_small
from cardsweep.operators.reporting import layout_report, subtotals, totals_to_date
from cardsweep.session import new_output
from cardsweep.sources.store import AppendStore
from cardsweep.sources.tables import SCHEMAS, Tables

KEYS = ["client_id", "subprogram_id"]
MEASURES = {"cards_to_date": "total_cards", "load_to_date": "total_load", "breakage_to_date": "breakage"}
SHEET_COLUMNS = ["client_id", "client_name", "subprogram_id", "subprogram_name", "currency", "total_cards",
                 "total_load", "avg_load", "net_breakage", "breakage_pct", "cards_to_date", "load_to_date",
                 "avg_load_to_date", "breakage_to_date", "breakage_pct_to_date"]
SHEET_TOTALS = ["total_cards", "total_load", "avg_load", "net_breakage", "cards_to_date", "load_to_date",
                "avg_load_to_date", "breakage_to_date"]
# Detail order: client name, ids, then the figures so repeated keys sort the same every run.
SHEET_ORDER = ["client_name", "_cid", "_sid", "currency", "subprogram_name", "total_cards", "total_load",
               "net_breakage", "cards_to_date", "load_to_date", "breakage_to_date"]


def dimension_keys(program_clients: DataFrame) -> DataFrame:
    """The dimension with integer ids (text trimmed, leading zeros ignored, other text NULL)."""
    return program_clients.select(parse_long(F.col("client_id")).alias("client_id"),
                                  parse_long(F.col("subprogram_id")).alias("subprogram_id"),
                                  "currency", "client_name")


def _sheet_rows(month_rows: DataFrame, dimension: DataFrame, to_date: DataFrame) -> DataFrame:
    """Detail rows: month rows x matching dimension rows (repeats multiply) with their to-date sums."""
    dim = broadcast_if_small(dimension.where(F.col("client_id").isNotNull() & F.col("subprogram_id").isNotNull())
                             .select(*KEYS, "currency"))
    rows = month_rows.join(dim, KEYS, "inner").join(to_date, [*KEYS, "month_year"], "inner")
    return rows.select(
        "month_year", F.col("client_id").alias("_cid"), F.col("subprogram_id").alias("_sid"),
        F.col("client_id").cast("string").alias("client_id"), F.upper("client_name").alias("client_name"),
        F.col("subprogram_id").cast("string").alias("subprogram_id"),
        F.upper("subprogram_name").alias("subprogram_name"), "currency",
        "total_cards", "total_load", average(F.col("total_load"), F.col("total_cards")).alias("avg_load"),
        F.col("breakage").alias("net_breakage"),
        month_percent(F.col("breakage"), F.col("total_load")).alias("breakage_pct"),
        "cards_to_date", "load_to_date",
        average(F.col("load_to_date"), F.col("cards_to_date")).alias("avg_load_to_date"),
        "breakage_to_date", to_date_percent(F.col("breakage_to_date"), F.col("load_to_date")).alias("breakage_pct_to_date"))


def build_program_report(t: Tables, period: ReportPeriod, chronological: bool = False) -> DataFrame:
    totals = t["monthly_totals"]
    month_rows = totals.where(F.col("month_year") == F.lit(period.key))
    to_date = (totals_to_date(totals, KEYS, MEASURES, "month_year", period.year, period.month, chronological)
               .withColumn("month_year", F.lit(period.key)))
    detail = _sheet_rows(month_rows, dimension_keys(t["program_clients"]), to_date)
    sums = subtotals(detail, ["currency"], SHEET_TOTALS, "client_id")
    sheet = layout_report(detail, sums, SHEET_ORDER, ["currency"])
    return sheet.select("row_no", *SHEET_COLUMNS)


def program_breakage_report(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Program sheet: to-date sums by the rule that compares year and month separately."""
    return build_program_report(Tables(spark, source_dir), reporting_period(run_date))


def program_breakage_report_chronological(spark: SparkSession, source_dir: str,
                                          run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Program sheet with true to-date sums: every month up to and including the report month."""
    return build_program_report(Tables(spark, source_dir), reporting_period(run_date), chronological=True)


def totals_to_date_job(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                       chronological: bool = False) -> DataFrame:
    p = reporting_period(run_date)
    return totals_to_date(Tables(spark, source_dir)["monthly_totals"], KEYS, MEASURES, "month_year", p.year, p.month,
                          chronological)


def totals_to_date_reference_rule(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Cards, load and breakage to date per program, comparing year and month separately."""
    return totals_to_date_job(spark, source_dir, run_date)


def totals_to_date_chronological(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """True cumulative cards, load and breakage per program up to the report month."""
    return totals_to_date_job(spark, source_dir, run_date, chronological=True)


# History ------------------------------------------------------------------------------


def _month_sums(totals: DataFrame) -> DataFrame:
    """Per key and calendar month: each measure's sum and its count of non-NULL values."""
    aggs = []
    for src in MEASURES.values():
        aggs += [F.sum(src).alias(f"_s_{src}"), F.count(src).alias(f"_n_{src}")]
    return (totals.withColumn("_y", key_year(F.col("month_year"))).withColumn("_m", key_month(F.col("month_year")))
            .groupBy(*KEYS, "_y", "_m").agg(*aggs))


def _finish(df: DataFrame) -> DataFrame:
    out = {}
    for name, src in MEASURES.items():
        value = F.when(F.col(f"_n_{src}") > 0, F.col(f"_s_{src}"))
        out[name] = value.cast("bigint" if src == "total_cards" else MONEY_TYPE)
    return df.withColumns(out)


def to_date_every_month(totals: DataFrame, chronological: bool = False) -> DataFrame:
    """To-date sums for every (key, month) at once, as (client_id, subprogram_id, month_year, ...).

    Chronological: one running sum per key over its months.  The default rule
    (year <= Y and month <= M) is a two-way running sum over a dense
    year x month grid per key: first down the years of each calendar month,
    then across the months of each year.  Both windows reuse one hash
    partitioning by key; no pairs of rows are formed.
    """
    sums = _month_sums(totals).repartition(*KEYS)
    cols = [c for c in sums.columns if c.startswith("_s_") or c.startswith("_n_")]
    if chronological:
        w = Window.partitionBy(*KEYS).orderBy(F.col("_y") * 12 + F.col("_m")).rowsBetween(Window.unboundedPreceding, 0)
        run = sums.select(*KEYS, "_y", "_m", *[F.sum(c).over(w).alias(c) for c in cols])
    else:
        span = sums.groupBy(*KEYS).agg(F.min("_y").alias("_y0"), F.max("_y").alias("_y1"))
        grid = span.select(*KEYS, F.explode(F.sequence("_y0", "_y1")).alias("_y")).select(
            "*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("_m"))
        dense = grid.join(sums, [*KEYS, "_y", "_m"], "left").fillna(0, subset=cols)
        down = Window.partitionBy(*KEYS, "_m").orderBy("_y").rowsBetween(Window.unboundedPreceding, 0)
        across = Window.partitionBy(*KEYS, "_y").orderBy("_m").rowsBetween(Window.unboundedPreceding, 0)
        run = dense.select(*KEYS, "_y", "_m", *[F.sum(c).over(down).alias(c) for c in cols])
        run = run.select(*KEYS, "_y", "_m", *[F.sum(c).over(across).alias(c) for c in cols])
    run = run.withColumn("month_year", (F.col("_m") * 10000 + F.col("_y")).cast("int"))
    return _finish(run).select(*KEYS, "month_year", *MEASURES)


def build_program_history(t: Tables, chronological: bool = False) -> DataFrame:
    totals = t["monthly_totals"]
    detail = _sheet_rows(totals, dimension_keys(t["program_clients"]), to_date_every_month(totals, chronological))
    return detail.select("month_year", *SHEET_COLUMNS)


def program_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Program sheet detail rows of every month on record, each with its own to-date rule."""
    return build_program_history(Tables(spark, source_dir))


# Backfill ------------------------------------------------------------------------------


def missing_monthly_totals(t: Tables, period: ReportPeriod, as_of: dt.datetime,
                           fetched: DataFrame | None = None) -> DataFrame:
    """Rows to append so every dimension key has a totals row in the report month.

    Keys are the dimension's distinct integer (client, subprogram) pairs.  A
    key with no row takes the rows ``fetched`` from upstream for it, or else a
    zero row named by the greatest directory names (each chosen on its own).
    An upstream failure is not swallowed: it raises.
    """
    keys = (dimension_keys(t["program_clients"]).where(F.col("client_id").isNotNull() & F.col("subprogram_id").isNotNull())
            .select(*KEYS).distinct())
    have = t["monthly_totals"].where(F.col("month_year") == F.lit(period.key)).select(*KEYS)
    missing = keys.join(have, KEYS, "left_anti")
    parts = []
    if fetched is not None:
        got = fetched.where(F.col("month_year") == F.lit(period.key)).join(missing, KEYS, "left_semi")
        parts.append(got.select(*SCHEMAS["monthly_totals"].fieldNames()))
        missing = missing.join(got.select(*KEYS), KEYS, "left_anti")
    names = t["program_directory"].groupBy(*KEYS).agg(F.max("client_name").alias("client_name"),
                                                      F.max("subprogram_name").alias("subprogram_name"))
    zero = F.lit(0).cast(MONEY_TYPE)
    parts.append(missing.join(names, KEYS, "left").select(
        *KEYS, F.lit(period.key).cast("int").alias("month_year"), "client_name", "subprogram_name",
        F.lit(0).cast("bigint").alias("total_cards"), zero.alias("total_load"), zero.alias("breakage"),
        F.lit(as_of).cast("timestamp_ntz").alias("inserted_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backfill_monthly_totals(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                            out_dir: str | None = None) -> DataFrame:
    """Append zero totals rows for dimension keys with no row in the report month, and return them.

    Appended rows are kept below ``out_dir`` and count as present, so a rerun
    with the same folder appends nothing.  Without a folder the run gets a new one.
    """
    store = AppendStore(spark, f"{out_dir or new_output(spark, 'monthly_totals')}/appended")
    t, schema = Tables(spark, source_dir), SCHEMAS["monthly_totals"]
    t = t.with_table("monthly_totals", store.combined("monthly_totals", t["monthly_totals"]))
    rows = missing_monthly_totals(t, reporting_period(run_date), dt.datetime.now().replace(microsecond=0))
    return store.append_and_return("monthly_totals", rows, schema)


# Month keys ------------------------------------------------------------------------------


def decode_period_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month keys of the monthly totals decoded into year, month and first day, ranked in calendar order."""
    keys = Tables(spark, source_dir)["monthly_totals"].groupBy("month_year").agg(F.count(F.lit(1)).alias("rows"))
    # One row per month on record: the window below is bounded by the calendar.
    w = Window.orderBy(key_ordinal(F.col("month_year")))
    return keys.select("month_year", key_year(F.col("month_year")).alias("year"),
                       key_month(F.col("month_year")).alias("month"),
                       key_month_start(F.col("month_year")).alias("month_start"), "rows",
                       F.dense_rank().over(w).cast("int").alias("calendar_rank"))


# Totals of every month -------------------------------------------------------------------

TOTAL_COLUMNS = ["total_cards", "total_load", "avg_load", "net_breakage", "cards_to_date", "load_to_date",
                 "avg_load_to_date", "breakage_to_date"]


def program_totals_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The program sheet's per-currency total rows for every month on record, with the number of programs.

    One pass over the restated detail rows: a month's totals equal the total
    rows of that month's sheet.
    """
    detail = build_program_history(Tables(spark, source_dir))
    types = dict(detail.dtypes)
    return detail.groupBy("month_year", "currency").agg(
        F.count(F.lit(1)).alias("programs"), *[F.sum(c).cast(types[c]).alias(c) for c in TOTAL_COLUMNS])


def breakage_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly totals against the card detail they summarise, per client and month.

    Both sides are aggregated before the full outer join, so the hot client
    costs one row per month on each side.  Gaps treat a missing side as zero.
    """
    t = Tables(spark, source_dir)
    totals = t["monthly_totals"].groupBy("client_id", "month_year").agg(
        F.sum("total_cards").alias("total_cards"), F.sum("breakage").cast(MONEY_TYPE).alias("total_breakage"))
    detail = t["card_expirations"].groupBy("client_id", "month_year").agg(
        F.count(F.lit(1)).alias("detail_cards"), F.sum("breakage").cast(MONEY_TYPE).alias("detail_breakage"))
    both = totals.join(detail, ["client_id", "month_year"], "full")
    zero = F.lit(0).cast(MONEY_TYPE)
    return both.select(
        "client_id", "month_year", "total_cards", "detail_cards", "total_breakage", "detail_breakage",
        (F.coalesce("total_cards", F.lit(0)) - F.coalesce("detail_cards", F.lit(0))).alias("cards_gap"),
        (F.coalesce("total_breakage", zero) - F.coalesce("detail_breakage", zero)).cast(MONEY_TYPE).alias("breakage_gap"))
