"""Report building blocks: to-date totals, per-currency subtotals, sheet layout, page counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsweep.functions.money import MONEY_TYPE
from cardsweep.functions.periods import key_month, key_ordinal, key_year
from cardsweep.operators.numbering import assign_row_ids


def to_date_filter(key: Column, year: int, month: int, chronological: bool = False) -> Column:
    """Month keys counted "to date" for report month (year, month).

    The default rule compares year and month separately (year <= Y and
    month <= M), which leaves out later months of earlier years; with
    ``chronological`` every month up to and including (Y, M) counts.
    """
    if chronological:
        return key_ordinal(key) <= year * 12 + month - 1
    return (key_year(key) <= year) & (key_month(key) <= month)


def totals_to_date(df: DataFrame, keys: Sequence[str], measures: dict[str, str], period_col: str,
                   year: int, month: int, chronological: bool = False) -> DataFrame:
    """Sum ``measures`` (output name -> input column) per key over the months counted to date."""
    aggs = []
    for out, src in measures.items():
        dtype = dict(df.dtypes)[src]
        total = F.sum(src)
        aggs.append((total.cast(MONEY_TYPE) if dtype.startswith("decimal") else total).alias(out))
    return df.where(to_date_filter(F.col(period_col), year, month, chronological)).groupBy(*keys).agg(*aggs)


def subtotals(df: DataFrame, by: Sequence[str], measures: Sequence[str], label_col: str, label: str = "Total") -> DataFrame:
    """One row per ``by`` value with ``label`` in ``label_col`` and the sums of ``measures``.

    Other columns of ``df`` are NULL.  Sums keep each column's type.
    """
    types = dict(df.dtypes)
    aggs = [F.sum(m).cast(types[m]).alias(m) for m in measures]
    sums = df.groupBy(*by).agg(*aggs).withColumn(label_col, F.lit(label))
    return _align(sums, df)


def _align(df: DataFrame, like: DataFrame) -> DataFrame:
    types = dict(like.dtypes)
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(types[c]).alias(c) for c in like.columns])


def layout_report(detail: DataFrame, totals: DataFrame, detail_order: Sequence[str],
                  total_order: Sequence[str], row_col: str = "row_no") -> DataFrame:
    """Detail rows, one blank row, then totals, numbered from 1 in that order.

    Each section is sorted ascending by its own columns, NULLs first.  The
    number of programs and reports grows with the data, so the rows are
    numbered by a distributed sort rather than one window in one task.
    """
    blank = detail.sparkSession.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in detail.dtypes])
    parts = (detail.withColumn("_section", F.lit(0))
             .unionByName(blank.withColumn("_section", F.lit(1)))
             .unionByName(_align(totals, detail).withColumn("_section", F.lit(2))))
    keys = [F.col("_section").asc()]
    keys += [F.when(F.col("_section") == 0, F.col(c)).asc_nulls_first() for c in detail_order]
    keys += [F.when(F.col("_section") == 2, F.col(c)).asc_nulls_first() for c in total_order]
    return assign_row_ids(parts, keys, id_col=row_col).drop("_section")


def page_counts(df: DataFrame, page_col: str = "page_name", id_col: str = "row_id") -> DataFrame:
    """Rows and least/greatest id per non-empty page."""
    return df.groupBy(page_col).agg(F.count(F.lit(1)).alias("row_count"), F.min(id_col).alias("first_row_id"),
                                    F.max(id_col).alias("last_row_id"))
