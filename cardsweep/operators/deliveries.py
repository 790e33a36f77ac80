"""Loading a new delivery of a whole table over the one loaded before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STAMPS = ["inserted_on", "updated_on", "in_source"]


def merge_delivery(loaded: DataFrame | None, delivery: DataFrame, key: str, load_time: dt.datetime) -> DataFrame:
    """The loaded table after ``delivery``: its values where it holds the key, the earlier ones elsewhere.

    ``inserted_on`` is the time of the load that brought the key.
    ``updated_on`` is the time of the last load that changed any value of a key
    already loaded, with NULLs equal; a row delivered again as it was keeps
    its stamps, so loading a delivery twice changes nothing.  ``in_source``
    tells whether ``delivery`` holds the key.  Keys are unique and never NULL.
    """
    load = F.lit(load_time).cast("timestamp_ntz")
    if loaded is None:
        return delivery.withColumns({"inserted_on": load, "updated_on": F.lit(None).cast("timestamp_ntz"),
                                     "in_source": F.lit(True)})
    values = F.struct(*[c for c in delivery.columns if c != key])
    old = loaded.select(key, values.alias("_old"), "inserted_on", "updated_on")
    new = delivery.select(key, values.alias("_new"))
    delivered, known = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    changed = delivered & known & ~F.col("_old").eqNullSafe(F.col("_new"))
    merged = old.join(new, key, "full_outer").select(
        key, F.coalesce("_new", "_old").alias("_row"), F.coalesce("inserted_on", load).alias("inserted_on"),
        F.when(changed, load).otherwise(F.col("updated_on")).alias("updated_on"), delivered.alias("in_source"))
    return merged.select(*[key if c == key else f"_row.{c}" for c in delivery.columns], *STAMPS)
