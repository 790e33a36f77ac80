"""The migrated order table: typed load, quarantine, JSON members, constraints, defaults and ids.

The table arrives with every value as text.  Conversion rules are declared
once in ``ORDER_SPEC`` and every job below starts from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_RUN_DATE
from cardsweep.functions.dates import shift_period
from cardsweep.functions.periods import reporting_period
from cardsweep.functions.text import parse_long, prefix_before
from cardsweep.operators.conform import (LOAD_TIME, apply_defaults, check_constraints, conform_json, conform_types,
                                        continue_identity, fitting_types, repeated_key_sets)
from cardsweep.operators.json_schema import json_members
from cardsweep.operators.numbering import assign_row_ids
from cardsweep.operators.relational import broadcast_if_small
from cardsweep.session import new_output
from cardsweep.sources.snapshots import SnapshotStore
from cardsweep.sources.tables import SCHEMAS, Tables

# Kind of value each migrated column must hold, in table order.
ORDER_SPEC = {
    "order_id": "integer", "order_kind": "text", "program_id": "integer", "row_loc_id": "integer",
    "funding_id": "text", "created_on": "timestamp", "shipped_on": "date", "is_active": "bit",
    "amount": "decimal(19,4)", "unsigned_ref": "unsigned64", "attributes": "text", "payload": "hex",
}
ORDER_RENAME = {"payload": "payload_hex"}
ORIGINAL_COLUMNS = SCHEMAS["legacy_orders"].fieldNames()


def conform_legacy_orders(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The migrated orders with real types, NULL placeholders and the failed-column list, as loaded.

    The load also sets aside rows that failed a conversion.  It writes below
    ``out_dir``, by default in a new folder of the shared output folder.
    """
    return write_conformed_orders(spark, source_dir, out_dir or new_output(spark, "legacy_orders"))["orders"]


def write_conformed_orders(spark: SparkSession, source_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write the conformed table, the quarantine of rows that failed a conversion, and the violations.

    Returns the three outputs read back from where they were written.
    """
    root = out_dir.rstrip("/")
    conformed = conform_types(Tables(spark, source_dir)["legacy_orders"], ORDER_SPEC, ORDER_RENAME)
    conformed.write.mode("overwrite").parquet(f"{root}/orders")
    written = spark.read.parquet(f"{root}/orders")
    written.where(F.size("failed") > 0).write.mode("overwrite").parquet(f"{root}/quarantine")
    legacy_violations(Tables(spark, source_dir)["legacy_orders"]).write.mode("overwrite").parquet(f"{root}/violations")
    return {name: spark.read.parquet(f"{root}/{name}") for name in ("orders", "quarantine", "violations")}


def legacy_violations(orders: DataFrame) -> DataFrame:
    """Repeated order ids (with their number of distinct versions) and NULL required values."""
    typed = conform_types(orders.withColumn("_orig", F.struct(*ORIGINAL_COLUMNS)),
                          {**ORDER_SPEC, "_orig": "text"}, ORDER_RENAME)
    return check_constraints(typed, "order_id", ["order_id", "order_kind", "created_on"])


def legacy_constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraint report of the migrated orders: duplicate ids and missing required values."""
    return legacy_violations(Tables(spark, source_dir)["legacy_orders"])


def candidate_order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated values of the column sets that could identify a migrated order, before one is declared its key."""
    orders = Tables(spark, source_dir)["legacy_orders"].withColumn("order_number", parse_long(F.col("order_id")))
    return repeated_key_sets(orders, {"order": ["order_number"], "order_version": ["order_number", "amount"],
                                      "reference": ["unsigned_ref"], "funding": ["order_kind", "funding_id"]})


def conform_json_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel, rush flag, line count and first tag from the orders' JSON text."""
    orders = Tables(spark, source_dir)["legacy_orders"]
    members = {"channel": ("$.channel", "string"), "rush": ("$.rush", "boolean"), "lines": ("$.lines", "int"),
               "first_tag": ("$.tags[0]", "string")}
    return conform_json(orders.select("order_id", "attributes"), "attributes", members).select(
        "order_id", "channel", "rush", "lines", "first_tag")


def migrated_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every text column and target type: how many values are filled, how many fit, and the least misfit."""
    return fitting_types(Tables(spark, source_dir)["legacy_orders"], {
        "BIGINT": "integer", "UNSIGNED": "unsigned64", "BOOLEAN": "bit", "DATE": "date", "TIMESTAMP": "timestamp",
        "DECIMAL": "decimal(19,4)", "DOUBLE": "double", "BINARY": "binary"})


def json_attribute_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paths, types and row counts of the members in the orders' JSON text; a path with several types has several rows."""
    return json_members(Tables(spark, source_dir)["legacy_orders"], "attributes")


def prior_period_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month, quarter and year starts of every order date, and the prior-period shifts."""
    typed = conform_types(Tables(spark, source_dir)["legacy_orders"], {"created_on": ORDER_SPEC["created_on"]})
    d = F.col("order_date")
    dates = typed.select(F.to_date("created_on").alias("order_date")).where(d.isNotNull()).distinct()
    return dates.select(
        "order_date", shift_period(d, "month").alias("month_start"),
        shift_period(d, "month", -1, "day").alias("day_before_month"),
        shift_period(d, "month", -1, "month").alias("month_before"),
        shift_period(d, "quarter").alias("quarter_start"), shift_period(d, "year").alias("year_start"),
        shift_period(d, "quarter", -3, "month").alias("prior_quarter_start"))


# A digest of a row as it arrived, which tells it from every other row.
ORIGINAL_DIGEST = "sha2(to_json(_orig), 256)"
ID_ORDER = ["unsigned_ref", "created_on", "amount", "program_id", "row_loc_id", "funding_id", "shipped_on",
            "is_active", "attributes", "order_kind"]


def continue_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """New ids after the current maximum, step one, for orders that arrived without a usable id."""
    orders = Tables(spark, source_dir)["legacy_orders"].withColumn("new_id", parse_long(F.col("order_id")))
    new = orders.where(F.col("new_id").isNull()).select(*ID_ORDER)
    return continue_identity(orders, new, "new_id", [F.col(c).asc_nulls_first() for c in ID_ORDER]).select(
        "new_id", *ID_ORDER)


def apply_load_defaults(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Conformed orders with absent values defaulted and changed rows restamped.

    Defaults: ``created_on`` is the load time, ``is_active`` true, ``amount``
    zero.  A row counts as changed when its order id arrived in more than one
    version; those rows get the load time as ``updated_at``, others keep
    their creation time.
    """
    load_time = as_of or dt.datetime.now().replace(microsecond=0)
    typed = conform_with_original(Tables(spark, source_dir)["legacy_orders"])
    return fill_load_defaults(typed, load_time, "updated_at").drop("_orig")


def conform_with_original(orders: DataFrame) -> DataFrame:
    """The conformed orders with each row as it arrived in the struct column ``_orig``."""
    return conform_types(orders.withColumn("_orig", F.struct(*ORIGINAL_COLUMNS)), {**ORDER_SPEC, "_orig": "text"},
                         ORDER_RENAME)


def fill_load_defaults(typed: DataFrame, load_time: dt.datetime, stamp_col: str) -> DataFrame:
    """Column defaults for absent values, and ``stamp_col`` with the time of each row's last change."""
    versions = (typed.where(F.col("order_id").isNotNull()).groupBy("order_id")
                .agg(F.count_distinct("_orig").alias("_versions")))
    # Rows without an id match nothing; a hash of the row in its place spreads them over all tasks.
    versions = versions.withColumnRenamed("order_id", "_id")
    spread = F.coalesce(F.col("order_id").cast("string"), F.xxhash64("_orig").cast("string"))
    marked = typed.join(versions, (spread == F.col("_id").cast("string")) & F.col("order_id").isNotNull(), "left").drop("_id")
    return apply_defaults(marked, {"created_on": LOAD_TIME, "is_active": True, "amount": 0}, load_time,
                          changed=F.col("_versions") > 1, stamp_col=stamp_col, created_col="created_on").drop("_versions")


def load_legacy_orders(spark: SparkSession, source_dir: str, load_time: dt.datetime = dt.datetime(2021, 7, 1),
                       out_dir: str | None = None) -> DataFrame:
    """Load the migrated orders for use: typed, with defaults and ids, unreadable rows set aside.

    Rows that repeat in every column count once.  Rows with a value that does
    not convert go to ``quarantine`` with the names of those columns, and
    constraint violations to ``violations``; both lie beside ``orders`` below
    ``out_dir``, by default in a new folder of the shared output folder.  Rows
    without an id get new ones after the greatest id of all rows.  A load into
    the same folder replaces the earlier one; rows keep the ids that it gave
    them, and ids of rows that have gone are not given again.
    """
    root = (out_dir or new_output(spark, "loaded_orders")).rstrip("/")
    orders = Tables(spark, source_dir)["legacy_orders"]
    typed = fill_load_defaults(conform_with_original(orders.distinct()), load_time, "updated_on")
    conform_with_original(orders.distinct()).drop("_orig").where(F.size("failed") > 0).write.mode("overwrite").parquet(
        f"{root}/quarantine")
    legacy_violations(orders).write.mode("overwrite").parquet(f"{root}/violations")

    usable = typed.where(F.size("failed") == 0)
    ids = lasting_ids(usable.where(F.col("order_id").isNull()), orders, SnapshotStore(spark, f"{root}/ids"))
    columns = [c for c in typed.columns if c not in ("_orig", "failed", "order_id")]
    numbered = usable.where(F.col("order_id").isNull()).withColumn("digest", F.expr(ORIGINAL_DIGEST)).join(ids, "digest")
    (usable.where(F.col("order_id").isNotNull()).select("order_id", *columns)
     .unionByName(numbered.select(F.col("given_id").alias("order_id"), *columns))
     .write.mode("overwrite").parquet(f"{root}/orders"))
    return spark.read.parquet(f"{root}/orders")


def lasting_ids(unnumbered: DataFrame, orders: DataFrame, store: SnapshotStore) -> DataFrame:
    """Columns digest and given_id for rows that arrived without an id; a row keeps its id in later loads.

    New ids follow the greatest id that any load has seen or given, so the id
    of a row that has gone is not given to another.
    """
    given = store.every("given")
    rows = unnumbered.withColumn("digest", F.expr(ORIGINAL_DIGEST))
    if given is not None:
        rows = rows.join(given, "digest", "left_anti")
    top = max(orders.agg(F.max(parse_long(F.col("order_id")))).first()[0] or 0, int(store.loaded_to() or 0))
    order = [F.col(f"_orig.{c}").asc_nulls_first() for c in [*ID_ORDER, "payload"]]
    new = assign_row_ids(rows, order, start=top + 1, id_col="given_id").select("digest", "given_id")
    store.commit({"given": new}, str(max(top, new.agg(F.max("given_id")).first()[0] or 0)))
    return store.every("given")


# Program and location of a card through its orders ---------------------------------------


def route_lookup(orders: DataFrame, kind: str, key_expr, key_name: str) -> DataFrame:
    """Least program and location id per key of one route; one row per key, so joins never multiply."""
    rows = orders.where(F.col("order_kind") == kind).select(
        key_expr.alias(key_name), parse_long(F.col("program_id")).alias("_prog"),
        parse_long(F.col("row_loc_id")).alias("_loc"))
    return rows.where(F.col(key_name).isNotNull()).groupBy(key_name).agg(
        F.min("_prog").alias(f"{key_name}_prog"), F.min("_loc").alias(f"{key_name}_loc"))


def build_fallback_lookup(t: Tables, month_key: int) -> DataFrame:
    cards = (t["card_expirations"].where(F.col("month_year") == F.lit(month_key))
             .select("row_id", prefix_before(F.col("address3")).alias("order_id"), "client_ref"))
    cards = cards.withColumn("_order_int", parse_long(F.col("order_id")))
    orders = t["legacy_orders"]
    by_order = route_lookup(orders, "ORDER", parse_long(F.col("order_id")), "_o")
    by_batch = route_lookup(orders, "BATCH", parse_long(F.col("order_id")), "_b")
    by_fund = route_lookup(orders, "FUNDING", F.col("funding_id"), "_f")
    # Most cards have no funding reference and some no order; the row id in its place spreads them over all tasks.
    order = F.coalesce("_order_int", "row_id")
    funding = F.coalesce("client_ref", F.col("row_id").cast("string"))
    has_order, has_funding = F.col("_order_int").isNotNull(), F.col("client_ref").isNotNull()
    joined = (cards.join(by_order, (order == F.col("_o")) & has_order, "left")
              .join(by_batch, (order == F.col("_b")) & has_order, "left")
              .join(by_fund, (funding == F.col("_f")) & has_funding, "left"))
    ids = joined.select("row_id", "order_id",
                        F.coalesce("_o_prog", "_b_prog", "_f_prog").alias("program_id"),
                        F.coalesce("_o_loc", "_b_loc", "_f_loc").alias("row_loc_id"))
    places = t["program_locations"]
    programs = broadcast_if_small(places.groupBy("program_id").agg(
        F.max(F.upper(F.trim("program_name"))).alias("program")))
    locations = broadcast_if_small(places.select(
        "row_loc_id", F.upper(F.concat("location_id", F.lit(" - "), "location_name")).alias("location")))
    return (ids.join(programs, "program_id", "left").join(locations, "row_loc_id", "left")
            .select("row_id", "order_id", "program_id", "row_loc_id", "program", "location"))


def fallback_program_lookup(spark: SparkSession, source_dir: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Program and location of each card of the report month through its order, batch order or funding."""
    return build_fallback_lookup(Tables(spark, source_dir), reporting_period(run_date).key)
