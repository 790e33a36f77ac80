"""Card-level detail of the month-end workbook.

Each expired card of the report month gets its order id, its client's
currency, the newest registered cardholder profile, and a currency page of
at most ``page_size`` rows.  The pages are written as one ordered output
each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_CONFIG, DEFAULT_RUN_DATE, CloseConfig
from cardsweep.functions.money import MONEY_TYPE
from cardsweep.functions.periods import ReportPeriod, key_month, key_ordinal, key_year, reporting_period
from cardsweep.functions.text import format_date, prefix_before
from cardsweep.operators.numbering import number_by_key, paginate
from cardsweep.operators.relational import add_null_columns, broadcast_if_small, latest_with_ties
from cardsweep.operators.reporting import page_counts
from cardsweep.plans.program_sheet import dimension_keys
from cardsweep.session import output_root
from cardsweep.sources.sinks import export_pages
from cardsweep.sources.snapshots import SnapshotStore
from cardsweep.sources.tables import PROFILE_FIELDS, Tables

REGISTERED = ["registered_first_name", "registered_last_name", "registered_address1", "registered_address2",
              "registered_city", "registered_state", "registered_zip", "registered_country"]
DETAIL_COLUMNS = ["row_id", "client_id", "client_name", "account_ending", "card_proxy", "created", "currency",
                  "value_load", "breakage", "expiration", "order_id", "program", "location", *PROFILE_FIELDS,
                  "client_key", "client_unique_id", "comment", "payment_ref", *REGISTERED, "page_name"]


def client_currency(program_clients: DataFrame) -> DataFrame:
    """One currency per client: that of its lowest subprogram, then the greatest currency, NULLs last.

    The window runs over the client-program dimension, a few rows per client.
    """
    dim = dimension_keys(program_clients).where(F.col("client_id").isNotNull())
    w = Window.partitionBy("client_id").orderBy(F.col("subprogram_id").asc_nulls_last(), F.col("currency").desc_nulls_last())
    return (dim.withColumn("_rank", F.row_number().over(w)).where("_rank = 1")
            .select("client_id", "currency"))


def latest_profiles(profiles: DataFrame, proxies: DataFrame | None = None,
                    columns: tuple = ("header_id", *PROFILE_FIELDS, "changed_at")) -> DataFrame:
    """Newest loaded profile (greatest record_id) per proxy, whatever date it describes.

    Two steps keep the wide rows out of any sort-based aggregate: a hash
    aggregate finds the greatest record_id per proxy over two narrow columns,
    then a join on the proxy keeps exactly the row with that id (record_id is
    unique).  With
    ``proxies`` the narrow side is first cut to those cards, so when the
    month's cards are few the id table is small enough to broadcast and the
    wide profile rows are filtered where they are read.
    """
    p = profiles.where(F.col("proxy_number").isNotNull())
    narrow = p.select("proxy_number", "record_id")
    if proxies is not None:
        narrow = narrow.join(proxies, narrow["proxy_number"] == proxies["card_proxy"], "left_semi")
    newest = narrow.groupBy("proxy_number").agg(F.max("record_id").alias("_newest"))
    # Joined on the proxy alone (one newest id per proxy) so the result stays
    # partitioned by proxy for the join with the cards that follows.  No id
    # exceeds the newest, so ">=" keeps exactly the newest row while staying a
    # filter rather than a second join key.
    wide = p.select("proxy_number", "record_id", *columns)
    return wide.join(newest, "proxy_number", "inner").where(F.col("record_id") >= F.col("_newest")).drop("_newest")


def refresh_card_profiles(spark: SparkSession, source_dir: str, profile_dir: str, buckets: int = 1024) -> DataFrame:
    """The newest profile of every card, stored in buckets of card numbers and brought up to date.

    Only records loaded after the last refresh are read and shuffled; the
    stored profiles stay in their buckets.  ``buckets`` counts when the table
    is first written.  Card reports that are given the result join it where it lies.
    """
    store = SnapshotStore(spark, profile_dir)
    number, last = map(int, (store.loaded_to() or f"{buckets} {-1 << 63}").split())
    records = Tables(spark, source_dir)["profile_records"].where(F.col("record_id") > F.lit(last))
    top = records.agg(F.max("record_id")).first()[0]
    if top is not None or store.loaded_to() is None:
        columns = ["proxy_number", "record_id", *PROFILE_FIELDS]
        rows = latest_profiles(records, columns=PROFILE_FIELDS).select(*columns).repartition(number, "proxy_number")
        stored = store.latest_bucketed("card_profiles", "proxy_number", number)
        if stored is not None:
            old = stored.select("proxy_number", F.struct(*columns).alias("_old"))
            rows = (old.join(rows.select("proxy_number", F.struct(*columns).alias("_new")), "proxy_number", "full_outer")
                    .select(F.coalesce("_new", "_old").alias("_row")).select("_row.*"))
        store.commit({"card_profiles": rows}, f"{number} {last if top is None else top}",
                     {"card_profiles": ("proxy_number", number)})
    return store.latest_bucketed("card_profiles", "proxy_number", number)


def cards_with_currency(t: Tables, month_key: int | None) -> DataFrame:
    cards = t["card_expirations"]
    if month_key is not None:
        cards = cards.where(F.col("month_year") == F.lit(month_key))
    currency = broadcast_if_small(client_currency(t["program_clients"]))
    return cards.join(currency, "client_id", "left")


def paged_cards(t: Tables, month_key: int | None, config: CloseConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cards with their currency and page name, before any profile is looked up."""
    return paginate(cards_with_currency(t, month_key), "currency", "row_id", config.page_size, within=["month_year"])


def card_rows(t: Tables, month_key: int | None, config: CloseConfig = DEFAULT_CONFIG,
              with_programs: bool = False, profiles: DataFrame | None = None) -> DataFrame:
    """Card detail rows with page names; pages are numbered within each month and currency.

    ``profiles`` are the newest ones of ``refresh_card_profiles``; without them
    they are looked up among all profile records.

    Program and location stay NULL unless ``with_programs`` looks them up
    through the card's order, batch order or funding request (one month only).
    """
    # Pages are numbered before the profile join: the per-range row counts
    # behind the numbering then come from a scan of three card columns, and
    # the profile join runs once, not again for the counts.
    cards = paged_cards(t, month_key, config)
    proxies = None
    if month_key is not None:
        proxies = t["card_expirations"].where(F.col("month_year") == F.lit(month_key)).select("card_proxy").distinct()
    newest = latest_profiles(t["profile_records"], proxies, PROFILE_FIELDS) if profiles is None else profiles
    prof = newest.select(
        "proxy_number", *[F.col(src).alias(dst) for src, dst in zip(PROFILE_FIELDS, REGISTERED)])
    found = cards.join(prof, cards["card_proxy"] == prof["proxy_number"], "left")
    rows = add_null_columns(found, {"program": "string", "location": "string"}).select(
        "month_year", "row_id", "client_id", "client_name", "account_ending", "card_proxy",
        format_date(F.col("created_at"), "slash_et").alias("created"), "currency", "value_load", "breakage",
        format_date(F.col("expires_at"), "slash_et").alias("expiration"),
        prefix_before(F.col("address3")).alias("order_id"),
        "program", "location", *PROFILE_FIELDS, "client_key", "client_unique_id", "comment", "payment_ref", *REGISTERED, "page_name")
    if with_programs and month_key is not None:
        from cardsweep.plans.migration import build_fallback_lookup

        found = build_fallback_lookup(t, month_key).select("row_id", F.col("program").alias("_program"),
                                                           F.col("location").alias("_location"))
        rows = (rows.join(found, "row_id", "left").withColumn("program", F.col("_program"))
                .withColumn("location", F.col("_location")).drop("_program", "_location"))
    return rows


def build_card_detail_report(t: Tables, period: ReportPeriod, config: CloseConfig = DEFAULT_CONFIG,
                             profiles: DataFrame | None = None) -> DataFrame:
    return card_rows(t, period.key, config, profiles=profiles).select(*DETAIL_COLUMNS)


def card_detail_report(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                       profile_dir: str | None = None) -> DataFrame:
    """Card-level detail for the report month, with currency pages.

    Monthly runs give a ``profile_dir``, where the newest profile of every card
    is kept from run to run, so a report shuffles its own cards only.
    """
    profiles = refresh_card_profiles(spark, source_dir, profile_dir) if profile_dir else None
    return build_card_detail_report(Tables(spark, source_dir), reporting_period(run_date), profiles=profiles)


def card_detail_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card-level detail of every expiry month at once; pages numbered per month and currency."""
    return card_rows(Tables(spark, source_dir), None).select(*DETAIL_COLUMNS, "month_year")


def build_page_manifest(t: Tables, period: ReportPeriod, page_size: int) -> DataFrame:
    cards = cards_with_currency(t, period.key).select("row_id", "currency")
    pages = paginate(cards, "currency", "row_id", page_size)
    return page_counts(pages)


def card_page_manifest(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                       page_size: int = DEFAULT_CONFIG.page_size) -> DataFrame:
    """Rows and row-id range of each non-empty currency page of the report month."""
    return build_page_manifest(Tables(spark, source_dir), reporting_period(run_date), page_size)


def page_layout(detail: DataFrame) -> DataFrame:
    """Line number of every card inside its page's output: client name (NULLs first), then row id.

    A page holds at most ``page_size`` rows, so the window per page is bounded.
    """
    w = Window.partitionBy("page_name").orderBy(F.col("client_name").asc_nulls_first(), F.col("row_id").asc())
    return detail.select("page_name", F.row_number().over(w).cast("long").alias("line_no"), "row_id")


def export_card_pages(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                      out_dir: str | None = None) -> DataFrame:
    """Write the report month's card pages (a rerun replaces them) and return their line layout."""
    t, period = Tables(spark, source_dir), reporting_period(run_date)
    target = out_dir or output_root(spark, f"card_pages/month_year={period.key}")
    export_pages(build_card_detail_report(t, period), target, "page_name", ["client_name", "row_id"], drop=["row_id"])
    return page_layout(paged_cards(t, period.key))


def cards_missing_profile(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Cards of the report month that no import record describes (proxy compared exactly)."""
    t = Tables(spark, source_dir)
    cards = t["card_expirations"].where(F.col("month_year") == F.lit(reporting_period(run_date).key))
    profiles = t["profile_records"].select("proxy_number")
    return (cards.join(profiles, cards["card_proxy"] == profiles["proxy_number"], "left_anti")
            .select("row_id", "client_id", "card_proxy"))


def latest_card_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest loaded profile of every card."""
    return latest_profiles(Tables(spark, source_dir)["profile_records"])


def tied_card_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards with several records for the day of their latest change: how many, and how many different contents.

    Where the contents differ, the day alone does not tell which profile is
    current; reports take the one that was loaded last.
    """
    p = Tables(spark, source_dir)["profile_records"].where("proxy_number IS NOT NULL AND changed_at IS NOT NULL")
    days = p.select("proxy_number", F.to_date("changed_at").alias("changed_on"), *PROFILE_FIELDS)
    return (latest_with_ties(days, ["proxy_number"], ["changed_on"]).groupBy("proxy_number", "changed_on")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(F.struct(*PROFILE_FIELDS)).alias("variant_count"))
            .where("row_count > 1"))


def number_card_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive sequence over all expired-card rows: calendar month, then row id."""
    cards = Tables(spark, source_dir)["card_expirations"].select("row_id", "month_year")
    months = [key_year(F.col("month_year")), key_month(F.col("month_year"))]
    return number_by_key(cards, "row_id", leading=months, id_col="seq")


def approx_distinct_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct cards per client and month from mergeable HLL sketches.

    Sketches are built map-side and merged in the shuffle, so the hot client
    costs no more than any other; small groups are counted exactly by the
    sketch's coupon mode.
    """
    cards = Tables(spark, source_dir)["card_expirations"]
    return (cards.groupBy("client_id", "month_year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_proxy", 12)).cast("bigint").alias("approx_cards")))


def repeat_card_expirations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client and expiry month: cards whose proxy already expired in an earlier calendar month.

    A card reported as expired twice has its breakage counted twice, which
    overstates what is owed.  The first expiry month per proxy is a hash
    aggregate (map-side combined, so a hot proxy costs one row per task),
    and joining it back has one row per proxy on the build side, so adaptive
    execution can split a hot proxy's card rows.  Months compare in calendar
    order, not by key value; rows without a proxy are never repeats, and rows
    of one proxy in the same month are not repeats of each other.
    """
    cards = Tables(spark, source_dir)["card_expirations"].select(
        "client_id", "month_year", "card_proxy", "breakage", key_ordinal(F.col("month_year")).alias("_ord"))
    first = (cards.where(F.col("card_proxy").isNotNull()).groupBy("card_proxy")
             .agg(F.min("_ord").alias("_first")))
    marked = cards.join(first, "card_proxy", "left").withColumn(
        "_repeat", F.coalesce(F.col("_ord") > F.col("_first"), F.lit(False)))
    zero = F.lit(0).cast(MONEY_TYPE)
    return marked.groupBy("client_id", "month_year").agg(
        F.count(F.lit(1)).alias("card_rows"),
        F.count_if("_repeat").alias("repeat_rows"),
        F.sum("breakage").cast(MONEY_TYPE).alias("total_breakage"),
        F.coalesce(F.sum(F.when(F.col("_repeat"), F.col("breakage"))), zero).cast(MONEY_TYPE).alias("repeat_breakage"))
