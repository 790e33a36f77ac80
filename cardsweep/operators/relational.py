"""Joins, updates and per-key picks, written as plain DataFrame plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsweep.functions.text import split_list

# Largest dimension that is shipped whole to every task, in rows and in bytes
# of its values.  Above either bound the join stays a shuffle join, which
# adaptive execution may still turn into a broadcast once it has measured the
# real size.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20


def _value_bytes(field: T.StructField) -> Column:
    """Bytes a value of ``field`` takes, rounded up: its length plus a word for text and binary,
    the length of its JSON text for nested values, 16 for any other type."""
    value = F.col(field.name)
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + 8
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.coalesce(F.octet_length(F.to_json(value)), F.lit(0)).cast("long") + 16
    return F.lit(16).cast("long")


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when it is proven small.

    One job counts the rows and adds up the bytes of their values, each task
    for its own part; both bounds must hold.
    """
    width = sum((_value_bytes(f) for f in df.schema.fields), F.lit(0).cast("long"))
    stats = (df
             .agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes"))
             .collect()[0])
    if stats["rows"] <= max_rows and stats["bytes"] <= max_bytes:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def add_null_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Every column of ``df`` plus empty typed columns to be filled later."""
    return df.withColumns({name: F.lit(None).cast(t) for name, t in types.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Drop rows where ``cond`` is true; rows where it is NULL stay, as with SQL DELETE."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def latest_row(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Exactly one row per key: the greatest by ``order_by`` (compared in turn, NULL lowest).

    Planned as one aggregate over a struct, so map tasks already reduce each
    key to one candidate before the shuffle; no window is needed.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = F.max(F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[c].alias(c) for c in [*order_by, *rest]]).select(*df.columns)


def latest_with_ties(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Every row tied for first place per key: greatest by ``order_by`` compared in turn, NULL lowest.

    The first place per key is one aggregate (combined map-side, so a hot
    key costs one row per task), joined back on the key; the join side has
    one row per key, so adaptive execution can split a hot key's rows.
    """
    best = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("_best"))
    best = best.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_best")
    cond = F.struct(*order_by).eqNullSafe(F.col("_best"))
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    return df.join(best, cond, "left_semi")


def update_from(target: DataFrame, source: DataFrame, on: Sequence[str], assignments: dict[str, str]) -> DataFrame:
    """``UPDATE target SET col = source.expr FROM source`` with one source row per key.

    Matched rows take the source values, NULLs included; unmatched rows keep
    theirs; the row count never changes.  ``source`` must already hold one
    row per key (use ``latest_row`` or an aggregate to pick it).
    """
    src = source.select(*on, *[F.col(v).alias(f"_new_{k}") for k, v in assignments.items()], F.lit(True).alias("_matched"))
    joined = target.join(src, list(on), "left")
    out = joined.withColumns(
        {k: F.when(F.col("_matched"), F.col(f"_new_{k}")).otherwise(F.col(k)) for k in assignments}
    )
    return out.select(*target.columns)


def not_in(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """SQL ``key NOT IN (SELECT other_key FROM other)``, NULL rules included.

    One NULL in ``other`` makes the result empty; a NULL ``key`` is kept only
    when ``other`` is empty.  Planned as an anti join plus two counts, so no
    side has to be broadcast.
    """
    other_key = other_key or key
    keys = other.select(F.col(other_key).alias("_k"))
    stats = keys.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("_k").isNull()).alias("_n_null"))
    kept = df.join(keys.where(F.col("_k").isNotNull()).distinct(), df[key] == F.col("_k"), "left_anti")
    return (kept.join(F.broadcast(stats), how="inner")
            .where((F.col("_n_null") == 0) & (F.col(key).isNotNull() | (F.col("_n") == 0)))
            .drop("_n", "_n_null"))


def select_batch(detail: DataFrame, batches: DataFrame, work_date, date_col: str = "work_of_date",
                 id_col: str = "header_id") -> DataFrame:
    """Rows of the batch whose date is ``work_date`` (time of day ignored); the greatest id if several.

    The batch id is looked up first, so the filter on it reaches the scan of ``detail``.
    """
    batch_id = batches.where(F.to_date(F.col(date_col)) == F.lit(work_date)).agg(F.max(id_col)).first()[0]
    return detail.where(F.lit(False) if batch_id is None else F.col(id_col) == F.lit(batch_id))


def split_to_rows(df: DataFrame, col: str, sep: str = ",", pos_col: str = "position", item_col: str = "item") -> DataFrame:
    """One row per list item with its position from 1; a NULL list gives no rows."""
    return (df.where(F.col(col).isNotNull())
            .select("*", F.posexplode(split_list(F.col(col), sep)).alias("_pos", item_col))
            .withColumn(pos_col, (F.col("_pos") + 1).cast("int")).drop("_pos"))


def zip_join(df: DataFrame, left: str, right: str, sep: str = ",", pos_col: str = "position",
             left_item: str = "left_item", right_item: str = "right_item") -> DataFrame:
    """Pair two delimited list columns by position, up to the shorter list's length."""
    a, b = split_list(F.col(left), sep), split_list(F.col(right), sep)
    zipped = df.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(
        "*", F.posexplode(F.arrays_zip(a.alias("l"), b.alias("r"))).alias("_pos", "_pair"),
        F.least(F.size(a), F.size(b)).alias("_n"))
    return (zipped.where(F.col("_pos") < F.col("_n"))
            .withColumn(pos_col, (F.col("_pos") + 1).cast("int"))
            .withColumn(left_item, F.col("_pair.l")).withColumn(right_item, F.col("_pair.r"))
            .drop("_pos", "_pair", "_n"))
