"""Tables of another database, read over JDBC in parallel ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def id_bounds(spark: SparkSession, url: str, table: str, split_column: str, properties: dict | None = None):
    """Least and greatest value of the split column, computed by the remote database."""
    query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties or {}).collect()[0]
    return row[0], row[1]


def scan_remote(spark: SparkSession, url: str, table: str, split_column: str, bounds: tuple | None = None,
                num_partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Read ``table`` as ``num_partitions`` range queries on ``split_column``.

    Each task issues ``WHERE split_column >= lo AND < hi`` for its stride, so
    the remote side is read in parallel and filters placed on the result are
    pushed into those queries.  Without ``bounds`` they are fetched first.
    """
    props = dict(properties or {})
    lo, hi = bounds if bounds is not None else id_bounds(spark, url, table, split_column, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)
