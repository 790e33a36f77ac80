"""Append-only snapshots of tables the jobs add rows to.

Parquet files are immutable, so appended rows live in their own folder and
readers see ``base UNION ALL appended``.  Appends go through Spark's commit
protocol: a failed job leaves no partial files behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``INSERT ... (column list)``: columns of ``schema`` in order, missing ones NULL, cast to type."""
    have = set(df.columns)
    return df.select(*[(F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


class AppendStore:
    """Rows appended to named tables, kept under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def appended(self, name: str, schema: T.StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name)).select(*schema.fieldNames())
        except Exception as exc:  # nothing appended yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def combined(self, name: str, base: DataFrame) -> DataFrame:
        return base.unionByName(self.appended(name, base.schema))

    def append_and_return(self, name: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """Append ``rows`` and return what was appended, read from its own batch of the table."""
        batch = f"{self.path(name)}/batch={uuid.uuid4().hex}"
        align_to(rows, schema).write.parquet(batch)
        return self.spark.read.schema(schema).parquet(batch)

    def append(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        self.append_and_return(name, rows, schema)
