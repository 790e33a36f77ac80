"""Writers of the month-end outputs.

CSV options are explicit: values are written as they are (no trimming),
empty strings are written quoted so they come back as empty strings and not
NULL, and every file has a header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsweep.config import DEFAULT_CONFIG

CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "nullValue": "",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true"}


def export_single_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """One sorted CSV file with one header, for a receiver that takes a single file.

    Only for results bounded by the business, such as one month's documents.
    """
    df.repartition(1).sortWithinPartitions(*order_by).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def keep_private(spark: SparkSession, path: str) -> None:
    """Let only the folder's owner read it, where the file system has permissions."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).setPermission(
        folder, jvm.org.apache.hadoop.fs.permission.FsPermission("700"))


def export_pages(df: DataFrame, path: str, page_col: str, order_by: Sequence[str], drop: Sequence[str] = (),
                 sensitive: Sequence[str] = DEFAULT_CONFIG.sensitive_columns) -> None:
    """One sorted CSV per non-empty page under ``path/page_col=<page>/``; a rerun replaces them all.

    Pages with a ``sensitive`` column are for the folder's owner only.

    Each page is hashed to a single task, so a page is one file; the sort
    within the task is what the writer keeps.  Pages are bounded by the page
    size, so no task holds more than one page's worth of rows per page.
    """
    ordered = (df.repartition(page_col).sortWithinPartitions(page_col, *[F.col(c).asc_nulls_first() for c in order_by])
               .drop(*drop))
    ordered.write.mode("overwrite").partitionBy(page_col).options(**CSV_OPTIONS).csv(path)
    if set(sensitive) & set(ordered.columns):
        keep_private(df.sparkSession, path)


def replace_output(df: DataFrame, root: str, period_col: str, period_of: Column, period: int | None,
                   partition_cols: Sequence[str], schema: str) -> DataFrame:
    """Write ``df`` below ``root`` by period, and return all that lies there, with the columns of ``schema``.

    With a ``period``, ``df`` holds that period's rows, and only its folder is
    replaced, output that no longer has rows included.  Without one everything is.
    """
    root = root.rstrip("/")
    if period is None:
        df.withColumn(period_col, period_of).write.mode("overwrite").partitionBy(period_col, *partition_cols).parquet(root)
    else:
        df.write.mode("overwrite").partitionBy(*partition_cols).parquet(f"{root}/{period_col}={period}")
    return df.sparkSession.read.schema(schema).option("basePath", root).parquet(root)


def export_report(spark: SparkSession, sheets: list[tuple[str, DataFrame, str | None, Sequence[str]]],
                  path: str, first_position: int = 1) -> DataFrame:
    """Write ordered sheets, one CSV folder each, and return their manifest as written.

    ``sheets`` holds (name, rows, order column or None, hidden columns) in
    workbook order.  An ordered sheet is written as a globally sorted folder
    whose part files, in name order, give the rows in sheet order.  Row counts
    are taken from the files read back, so the manifest describes exactly
    what was written.
    """
    parts = []
    for i, (name, df, order_col, hidden) in enumerate(sheets):
        out = f"{path.rstrip('/')}/{name}"
        ordered = df.orderBy(order_col) if order_col else df
        ordered.drop(*hidden).write.mode("overwrite").options(**CSV_OPTIONS).csv(out)
        parts.append(read_csv(spark, out).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(first_position + i).cast("int").alias("position"), F.lit(name).alias("sheet_name"),
            F.col("row_count").cast("bigint")))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest
