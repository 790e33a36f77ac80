"""Comparison of Spark results with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "cardsweep"


def reference_sql(name: str) -> str:
    matches = list(SQL_DIR.rglob(f"{name}.sql"))
    assert len(matches) == 1, f"expected one {name}.sql, found {matches}"
    return matches[0].read_text()


def duckdb_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, float):
        return ("f", round(v, 9))
    if v is None:
        return ("n",)
    return ("s", v)


def normalized(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(spark_df, source_dir: str, name: str):
    """The query's rows equal the reference SQL's rows, as multisets, column by column."""
    mine = normalized(tuple(r) for r in spark_df.collect())
    theirs = normalized(duckdb_rows(source_dir, reference_sql(name)))
    assert len(mine) == len(theirs), f"{name}: {len(mine)} rows, reference {len(theirs)}"
    for a, b in zip(mine, theirs):
        assert a == b, f"{name}: first difference\n mine:      {a}\n reference: {b}"
