"""Upstream loads, the settlement check, import history and unclaimed balances against reference SQL."""

from __future__ import annotations

import os

import pytest

from cardsweep.plans import import_history, unclaimed, upstream_loads
from tests.conftest import data_root
from tests.helpers import duckdb_rows, normalized, reference_sql

QUERIES = {
    "load_computed_summaries": upstream_loads.load_computed_summaries,
    "settlement_reconciliation": upstream_loads.settlement_reconciliation,
    "client_name_history": import_history.client_name_history,
    "import_day_audit": import_history.import_day_audit,
    "unclaimed_balances_by_region": unclaimed.unclaimed_balances_by_region,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    if not os.path.isdir(source):
        pytest.skip(f"no {folder} tables")
    mine = normalized(tuple(r) for r in QUERIES[name](spark, source).collect())
    theirs = normalized(duckdb_rows(source, reference_sql(name)))
    assert mine and mine == theirs


def test_fetched_totals_are_added_once(spark, sf001, out_dir):
    rows = upstream_loads.load_fetched_totals(spark, sf001, out_dir).drop("inserted_at").collect()
    assert rows and normalized(map(tuple, rows)) == normalized(duckdb_rows(sf001, reference_sql("load_fetched_totals_rows")))
    assert upstream_loads.load_fetched_totals(spark, sf001, out_dir).count() == 0


def test_computed_summaries_keep_their_source_on_a_rerun(spark, sf001, out_dir):
    first = normalized(map(tuple, upstream_loads.load_computed_summaries(spark, sf001, out_dir).collect()))
    assert normalized(map(tuple, upstream_loads.load_computed_summaries(spark, sf001, out_dir).collect())) == first
