"""Consecutive numbering in a given order, without funnelling rows into one task.

A window with no partition (or one partition per currency) would sort each
group in a single task.  Two plans avoid that:

* ``number_by_key``, for orders ending in a numeric key such as ``row_id``:
  rows fall into fixed ranges of the key, the rows per range are counted,
  the small count table is prefix-summed, and each row's number is its
  range's offset plus its ``row_number`` inside the range.  Ranges are
  bounded, so a hot group spreads over many tasks; the plan is pure and
  repeatable, with no materialisation.
* ``assign_row_ids``, for any order: rows are range-partitioned and sorted
  by Spark, tagged with their partition and position, and materialised with
  ``checkpoint()`` so the tags are fixed; offsets again come from a prefix
  sum over the small per-partition counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsweep.operators.relational import broadcast_if_small
from cardsweep.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits
# Key values per range in number_by_key: at most this many rows share one window task.
KEY_RANGE_WIDTH = 1 << 20


def number_by_key(df: DataFrame, key: str, partition_by: Sequence[str] = (), leading: Sequence[Column] = (),
                  start: int = 1, id_col: str = "row_no", width: int = KEY_RANGE_WIDTH) -> DataFrame:
    """Number rows within ``partition_by`` groups ordered by ``leading`` columns, then numeric ``key``.

    Ties on every order column get consecutive numbers in an unspecified
    order.  The count table has one row per (group, leading values, key
    range) and is broadcast only after a size check.
    """
    groups = list(partition_by)
    lead = [c.alias(f"_lead{i}") for i, c in enumerate(leading)]
    lead_names = [f"_lead{i}" for i in range(len(lead))]
    tagged = df.select("*", *lead, F.floor(F.col(key) / width).cast("long").alias("_range"))
    counts = tagged.groupBy(*groups, *lead_names, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    before = (Window.partitionBy(*groups).orderBy(*[F.col(c).asc_nulls_first() for c in [*lead_names, "_range"]])
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*[F.col(c).alias(f"_o_{c}") for c in [*groups, *lead_names, "_range"]],
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    offsets = broadcast_if_small(offsets)
    cond = None
    for c in [*groups, *lead_names, "_range"]:
        part = F.col(c).eqNullSafe(F.col(f"_o_{c}"))
        cond = part if cond is None else cond & part
    inner = Window.partitionBy(*groups, *lead_names, "_range").orderBy(F.col(key).asc_nulls_first())
    numbered = (tagged.join(offsets, cond, "inner")
                .withColumn(id_col, (F.lit(start) + F.col("_before") + F.row_number().over(inner) - 1).cast("long")))
    return numbered.select(*df.columns, id_col)


def assign_row_ids(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (), start: int = 1,
                   id_col: str = "row_no") -> DataFrame:
    """Number rows ``start, start+1, ...`` within each ``partition_by`` group in ``order_by`` order.

    Rows tied on every order key get consecutive numbers in an unspecified
    order.  The result does not depend on how the input is split.
    """
    groups = list(partition_by)
    ordering = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    checkpoint_root(df.sparkSession)
    # The range sort samples its input before sorting it; keeping the input
    # (memory, spilling to disk) lets the sample and the sort share one
    # computation of it.  It is released once the tagged rows are checkpointed.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged = source.orderBy(*ordering).withColumn("_mono", F.monotonically_increasing_id()).checkpoint(eager=True)
    finally:
        source.unpersist()
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mono"), _POSITION_BITS))
    stats = tagged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(F.col("_part").alias("_s_part"), *[F.col(g).alias(f"_s_{i}") for i, g in enumerate(groups)],
                         "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    stats = broadcast_if_small(stats)
    cond = F.col("_part") == F.col("_s_part")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{i}"))
    numbered = tagged.join(stats, cond, "inner").withColumn(
        id_col, (F.lit(start) + F.col("_before") + F.col("_mono") - F.col("_first")).cast("long"))
    return numbered.select(*df.columns, id_col)


def paginate(df: DataFrame, group: str, key: str, page_size: int, within: Sequence[str] = (),
             page_col: str = "page_name", null_name: str = "null") -> DataFrame:
    """Page names per ``group`` value (within each ``within`` group), rows numbered by numeric ``key``.

    page = ceil(number / page_size).  Page 1 is named after the group value
    (``null_name`` for NULL), later ones get ``_2``, ``_3``...
    """
    numbered = number_by_key(df, key, [*within, group], id_col="_seq")
    page = F.floor((F.col("_seq") + page_size - 1) / page_size).cast("long")
    base = F.coalesce(F.col(group), F.lit(null_name))
    name = F.when(page == 1, base).otherwise(F.concat(base, F.lit("_"), page.cast("string")))
    return numbered.withColumn(page_col, name).drop("_seq")
