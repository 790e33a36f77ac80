"""The migrated order table, kept up to date with later deliveries of the whole table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardsweep.operators.deliveries import merge_delivery
from cardsweep.sources.snapshots import SnapshotStore


def load_order_delivery(spark: SparkSession, delivery: DataFrame, out_dir: str, load_time: dt.datetime) -> DataFrame:
    """Load a conformed delivery, one row per order id, over the orders that earlier loads left in ``out_dir``.

    Orders whose values changed are stamped with the load time; orders missing
    from the delivery stay.  The table is committed as a whole, so a failed
    load leaves the one before.
    """
    store = SnapshotStore(spark, out_dir)
    store.commit({"orders": merge_delivery(store.latest("orders"), delivery, "order_id", load_time)},
                 loaded_to=load_time.isoformat())
    return store.latest("orders")
