"""Card detail, pages and their export, profiles and numbering."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from cardsweep.operators.numbering import assign_row_ids, number_by_key, paginate
from cardsweep.plans import card_detail
from tests.helpers import assert_same_rows

QUERIES = ["card_detail_report", "card_detail_history", "card_page_manifest", "cards_missing_profile",
           "latest_card_profiles", "number_card_rows", "repeat_card_expirations"]


def test_paging_example(spark):
    df = spark.createDataFrame([(i, "USD") for i in range(1, 6)] + [(6, None)], "row_id long, currency string")
    out = {r.row_id: r.page_name for r in paginate(df, "currency", "row_id", 2).collect()}
    assert out == {1: "USD", 2: "USD", 3: "USD_2", 4: "USD_2", 5: "USD_3", 6: "null"}


@pytest.mark.parametrize("method", ["sorted", "key_ranges"])
def test_numbering_independent_of_split(spark, method):
    base = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    for parts in (1, 7, 31):
        if method == "sorted":
            got = assign_row_ids(base.repartition(parts), [F.col("k").asc()], ["g"]).collect()
        else:
            got = number_by_key(base.repartition(parts), "k", ["g"], width=64).collect()
        by_group = {}
        for r in got:
            by_group.setdefault(r.g, []).append((r.k, r.row_no))
        for rows in by_group.values():
            rows.sort()
            assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_approx_distinct_within_bounds(spark, sf001):
    approx = {(r.client_id, r.month_year): r.approx_cards for r in card_detail.approx_distinct_cards(spark, sf001).collect()}
    cards = spark.read.parquet(os.path.join(sf001, "card_expirations.parquet"))
    exact = {(r.client_id, r.month_year): r.n for r in
             cards.groupBy("client_id", "month_year").agg(F.countDistinct("card_proxy").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n <= 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.15 * n


def test_profile_is_newest_loaded(spark):
    # Made-up profile rows: a late record (greater id, older change date) wins.
    rows = [(1, 1, "P1", "old", dt.datetime(2021, 1, 5)), (2, 1, "P1", "late", dt.datetime(2020, 1, 1)),
            (3, 1, None, "none", dt.datetime(2021, 1, 1))]
    df = spark.createDataFrame(rows, "record_id long, header_id long, proxy_number string, first_name string, "
                                     "changed_at timestamp_ntz")
    for c in ["last_name", "address_line1", "address_line2", "city", "state", "zip", "country_code"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    got = card_detail.latest_profiles(df).collect()
    assert [(r.proxy_number, r.first_name) for r in got] == [("P1", "late")]


def test_sequence_across_many_key_ranges(spark, sf001):
    from cardsweep.functions.periods import key_month, key_year
    cards = spark.read.parquet(os.path.join(sf001, "card_expirations.parquet")).select("row_id", "month_year")
    months = [key_year(F.col("month_year")), key_month(F.col("month_year"))]
    seq = number_by_key(cards, "row_id", leading=months, id_col="seq", width=97)
    assert_same_rows(seq, sf001, "number_card_rows")


def test_card_detail_with_program_lookup(spark, sf001):
    from cardsweep.functions.periods import reporting_period
    from cardsweep.plans.migration import fallback_program_lookup
    from cardsweep.sources.tables import Tables
    rows = card_detail.card_rows(Tables(spark, sf001), reporting_period(dt.date(2021, 5, 15)).key, with_programs=True)
    got = {r.row_id: (r.program, r.location) for r in rows.collect()}
    want = {r.row_id: (r.program, r.location) for r in fallback_program_lookup(spark, sf001).collect()}
    assert got == want and any(v != (None, None) for v in got.values())


def test_repeat_expirations_in_calendar_order(spark, out_dir):
    from decimal import Decimal

    from cardsweep.sources.tables import SCHEMAS

    # Made-up expired cards.  P1 expires in December 2020 (key 122020) and
    # again in January 2021 (key 12021, numerically smaller); P2 twice in one
    # month; two rows have no proxy; P3 comes back with a NULL breakage.
    rows = [(1, 7, 122020, "P1", Decimal("1.5")), (2, 7, 12021, "P1", Decimal("2.25")),
            (3, 7, 12021, "P2", Decimal("1")), (4, 7, 12021, "P2", Decimal("1")),
            (5, 8, 12021, None, Decimal("3")), (6, 8, 22021, None, Decimal("3")),
            (7, 8, 12021, "P3", Decimal("4")), (8, 8, 22021, "P3", None)]
    df = spark.createDataFrame(rows, "row_id long, client_id long, month_year int, card_proxy string, "
                                     "breakage decimal(19,4)")
    full = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in SCHEMAS["card_expirations"].fields])
    full.write.parquet(os.path.join(out_dir, "card_expirations.parquet"))
    got = {(r.client_id, r.month_year): (r.card_rows, r.repeat_rows, r.total_breakage, r.repeat_breakage)
           for r in card_detail.repeat_card_expirations(spark, out_dir).collect()}
    assert got == {
        (7, 122020): (1, 0, Decimal("1.5"), Decimal("0")),
        (7, 12021): (3, 1, Decimal("4.25"), Decimal("2.25")),
        (8, 12021): (2, 0, Decimal("7"), Decimal("0")),
        (8, 22021): (2, 1, Decimal("3"), Decimal("0")),
    }


def test_card_detail_plan_reads_profiles_once_per_side(spark, sf001):
    import re

    plan = card_detail.card_detail_report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    # The newest-profile pick reads the profiles twice (narrow ids, then the wide rows), never more:
    # the page counts must not repeat the profile join.
    assert len(re.findall(r"profile_records\.parquet", plan)) == 2
    # The page counts read only the columns they need from the card table.
    card_reads = re.findall(r"card_expirations\.parquet\], PartitionFilters: \[\], PushedFilters: \[[^\]]*\], "
                            r"ReadSchema: struct<([^>]*)>", plan)
    assert any(schema.count(":") <= 3 for schema in card_reads), card_reads
