"""The broadcast size check."""

from __future__ import annotations

from cardsweep.operators.relational import broadcast_if_small


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_needs_both_bounds(spark):
    df = spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text", "CAST(NULL AS STRING) AS empty",
                                      "array(id, id) AS pair")
    assert _hinted(broadcast_if_small(df))
    # About a megabyte of text: over a byte bound of half that, though under the row bound.
    assert not _hinted(broadcast_if_small(df, max_bytes=500_000))
    assert not _hinted(broadcast_if_small(df, max_rows=999))
    assert _hinted(broadcast_if_small(spark.range(0)))


def test_latest_with_ties_keeps_every_tied_row(spark):
    import datetime as dt

    from cardsweep.operators.relational import latest_with_ties

    d1, d2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    # Made-up rows: key "a" has two rows tied for newest, key None one row,
    # key "b" only NULL dates (tied among themselves), key "c" a NULL date that loses.
    rows = [("a", d1, 1), ("a", d2, 2), ("a", d2, 3), (None, d1, 4), ("b", None, 5), ("b", None, 6),
            ("c", None, 7), ("c", d1, 8)]
    df = spark.createDataFrame(rows, "k string, changed timestamp_ntz, id long")
    got = sorted(r.id for r in latest_with_ties(df, ["k"], ["changed"]).collect())
    assert got == [2, 3, 4, 5, 6, 8]
