"""Migrated orders, card program lookup, summary lists and duplicate checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from cardsweep.plans import migration, quality

QUERIES = {
    "conform_legacy_orders": migration.conform_legacy_orders,
    "legacy_constraint_violations": migration.legacy_constraint_violations,
    "prior_period_bounds": migration.prior_period_bounds,
    "continue_order_ids": migration.continue_order_ids,
    "conform_json_attributes": migration.conform_json_attributes,
    "fallback_program_lookup": migration.fallback_program_lookup,
    "monthly_totals_duplicates": quality.monthly_totals_duplicates,
    "report_summary_duplicates": quality.report_summary_duplicates,
}


def test_load_defaults_brute_force(spark, sf001):
    load = dt.datetime(2021, 5, 15, 6)
    out = migration.apply_load_defaults(spark, sf001, as_of=load).collect()
    typed = migration.conform_legacy_orders(spark, sf001).collect()
    raw = spark.read.parquet(f"{sf001}/legacy_orders.parquet").collect()
    versions = {}
    for r, t in zip(raw, typed):
        if t.order_id is not None:
            versions.setdefault(t.order_id, set()).add(tuple(r))
    assert len(out) == len(typed)
    expected = sorted(((t.order_id, t.created_on or load, True if t.is_active is None else t.is_active,
                        t.amount if t.amount is not None else Decimal("0.0000"),
                        load if t.order_id is not None and len(versions[t.order_id]) > 1 else (t.created_on or load))
                       for t in typed), key=repr)
    mine = sorted(((r.order_id, r.created_on, r.is_active, r.amount, r.updated_at) for r in out), key=repr)
    assert mine == expected


def test_continue_ids_example(spark):
    df = spark.createDataFrame([("3",), ("7",), ("",), (" x",)], "order_id string")
    for c in migration.ID_ORDER:
        df = df.withColumn(c, F.lit(None).cast("string"))
    from cardsweep.operators.numbering import assign_row_ids
    from cardsweep.functions.text import parse_long
    top = df.agg(F.max(parse_long(F.col("order_id")))).collect()[0][0]
    new = df.where(parse_long(F.col("order_id")).isNull())
    ids = sorted(r.new_id for r in assign_row_ids(new, [F.col("order_id")], start=top + 1, id_col="new_id").collect())
    assert ids == [8, 9]


def test_load_writes_quarantine(spark, sf001, out_dir):
    outs = migration.write_conformed_orders(spark, sf001, out_dir)
    assert outs["orders"].count() == spark.read.parquet(f"{sf001}/legacy_orders.parquet").count()
    q = outs["quarantine"].collect()
    assert q and all(len(r.failed) > 0 for r in q)
    assert outs["quarantine"].count() == outs["orders"].where(F.size("failed") > 0).count()
    assert outs["violations"].count() > 0


def test_loaded_orders_are_complete_and_numbered(spark, sf001, out_dir):
    loaded = migration.load_legacy_orders(spark, sf001, out_dir=out_dir)
    first = sorted(map(repr, loaded.collect()))
    raw = spark.read.parquet(f"{sf001}/legacy_orders.parquet")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    assert loaded.count() + quarantine.count() == raw.distinct().count()
    assert loaded.where("order_id is null or created_on is null or is_active is null or amount is null").count() == 0
    top = max(r.order_id or 0 for r in migration.conform_legacy_orders(spark, sf001).collect())
    new = sorted(r.order_id for r in loaded.where(F.col("order_id") > top).collect())
    assert new and new == list(range(top + 1, top + 1 + len(new)))
    assert sorted(map(repr, migration.load_legacy_orders(spark, sf001, out_dir=out_dir).collect())) == first
