"""Jobs that carry tables on from run to run: day by day, delivery by delivery, and month by month."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from cardsweep.functions.text import parse_long
from cardsweep.operators.deliveries import merge_delivery
from cardsweep.operators.json_schema import json_members
from cardsweep.plans import (balances, card_detail, migration, month_end, quality, settlement,
                             statements, upstream_loads)
from cardsweep.sources.tables import Tables
from tests.helpers import assert_same_rows, normalized


def rows_of(df) -> list:
    return normalized(map(tuple, df.collect()))


@pytest.mark.parametrize("job", [card_detail.tied_card_profiles, migration.candidate_order_keys, migration.migrated_column_types,
                                 balances.roll_forward_balances, quality.report_completeness], ids=lambda job: job.__name__)
def test_matches_reference_sql(spark, sf001, job):
    assert_same_rows(job(spark, sf001), sf001, job.__name__)


def test_only_changed_rows_are_restamped(spark):
    """Made-up deliveries: row 1 stays, 2 changes to NULL, 3 is missing, 4 is new."""
    first, second = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    schema = "k long, a string, b double"
    one = merge_delivery(None, spark.createDataFrame([(1, None, 1.0), (2, "x", 2.0), (3, "y", None)], schema), "k", first)
    delivery = spark.createDataFrame([(1, None, 1.0), (2, None, 2.0), (4, "z", 4.0)], schema)
    two = merge_delivery(one, delivery, "k", second)
    assert sorted(map(tuple, two.collect())) == [
        (1, None, 1.0, first, None, True), (2, None, 2.0, first, second, True),
        (3, "y", None, first, None, False), (4, "z", 4.0, second, None, True)]
    assert rows_of(merge_delivery(two, delivery, "k", dt.datetime(2021, 3, 1))) == rows_of(two)


def test_monthly_report_does_not_shuffle_profiles(spark, sf001, out_dir, monkeypatch):
    plain = rows_of(card_detail.card_detail_report(spark, sf001))
    records = Tables.__getitem__

    def early(self, name):
        df = records(self, name)
        return df.where("record_id % 3 > 0 AND record_id < 9000") if name == "profile_records" else df

    with monkeypatch.context() as patched:
        patched.setattr(Tables, "__getitem__", early)
        card_detail.refresh_card_profiles(spark, sf001, out_dir, buckets=6)
    profiles = card_detail.refresh_card_profiles(spark, sf001, out_dir)
    newer = Tables(spark, sf001)["profile_records"].where("record_id > 8999 OR record_id % 3 > 0")
    assert profiles.count() == newer.where("proxy_number IS NOT NULL").select("proxy_number").distinct().count()

    whole = os.path.join(out_dir, "whole")
    card_detail.refresh_card_profiles(spark, sf001, whole, buckets=6)
    report = card_detail.card_detail_report(spark, sf001, profile_dir=whole)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert rows_of(report) == plain
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, line in enumerate(plan.splitlines()) if "card_profiles_" in line and "Scan" in line)
    depth = len(re.match(r"[\s:|+-]*", plan.splitlines()[scan]).group())
    above = []  # the operators between the profile scan and its join
    for line in reversed(plan.splitlines()[:scan]):
        indent = len(re.match(r"[\s:|+-]*", line).group())
        if indent < depth:
            above.append(line)
            depth = indent
        if "SortMergeJoin" in line and indent == depth:
            break
    assert above and not any("Exchange" in line for line in above)
    assert "Bucketed: true" in plan


def test_statements_of_one_month_are_replaced(spark, sf001, out_dir):
    everything = statements.client_statements(spark, sf001, out_dir=out_dir)
    assert_same_rows(everything, sf001, "client_statements")
    first = rows_of(everything)

    def files(month: int) -> set[str]:
        return {name for _, _, names in os.walk(os.path.join(out_dir, f"month={month}")) for name in names}

    before = files(32021), files(22021)
    again = statements.client_statements(spark, sf001, 32021, out_dir)
    assert rows_of(again) == first
    assert before[1] == files(22021) and not before[0] & {f for f in files(32021) if f.startswith("part")}
    reports = {r[0] for r in again.where("month_year = 32021").select("report_id").distinct().collect()}
    assert {f"report={r}" for r in reports} == {f for f in os.listdir(os.path.join(out_dir, "month=32021")) if "=" in f}


def test_upstream_loads_reach_the_close(spark, sf0001, out_dir):
    upstream_loads.load_fetched_totals(spark, sf0001, out_dir)
    computed = Tables(spark, sf0001)["computed_summaries"]
    missing = settlement.backfill_report_summaries(spark, sf0001, computed=computed, out_dir=out_dir)
    supplied = missing.join(computed, ["report_id", "month_year"], "left_semi").count()
    assert settlement.backfill_report_summaries(spark, sf0001, computed=computed, out_dir=out_dir).count() == missing.count() - supplied
    assert month_end.run_month_end(spark, sf0001, out_dir).count() >= 3


def test_json_members_and_conflicts(spark):
    texts = ['{"a":1}', '{"a":["x", "y"]}', ' {"a":1.0,"b":{"c":null}} ', '{"a":1,"a":2}', "", "NaN", "1e5", None, "[1,2] x",
             '{"big": ' + "9" * 5000 + "}", "[" * 100_000]
    got = {tuple(r) for r in json_members(spark.createDataFrame([(t,) for t in texts], "j string"), "j").collect()}
    assert got == {("$", "object", 4), ("$", "invalid", 5), ("$", "number", 1), ("$.a", "integer", 1), ("$.a", "array", 1),
                   ("$.a[]", "string", 1), ("$.a", "number", 1), ("$.b", "object", 1), ("$.b.c", "null", 1),
                   ("$.big", "integer", 1)}


def test_ids_are_never_given_twice(spark, sf0001, out_dir, monkeypatch):
    """The rows with the greatest ids go and new ones come: these get ids that no row has had, and others keep theirs."""
    first = {r.order_id for r in migration.load_legacy_orders(spark, sf0001, out_dir=out_dir).collect()}
    orders = Tables.__getitem__
    greatest = Tables(spark, sf0001)["legacy_orders"].agg(F.max(parse_long(F.col("order_id")))).first()[0]

    def later(self, name):
        df = orders(self, name)
        if name != "legacy_orders":
            return df
        made_up = df.limit(3).withColumns({"order_id": F.lit(None).cast("string"), "funding_id": F.lit("made up")})
        return df.where(parse_long(F.col("order_id")) < greatest).unionByName(made_up)

    with monkeypatch.context() as patched:
        patched.setattr(Tables, "__getitem__", later)
        second = migration.load_legacy_orders(spark, sf0001, out_dir=out_dir).collect()
    new = {r.order_id for r in second if r.funding_id == "made up"}
    assert new and min(new) > max(first)
    assert {r.order_id for r in migration.load_legacy_orders(spark, sf0001, out_dir=out_dir).collect()} == first
