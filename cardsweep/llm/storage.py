"""Intermediate tables in the folder that all executors share, and batches of rows in Python tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardsweep.session import checkpoint_root


#: Rows handed to Python at once.  A row holds a whole text, and several workers share an executor's memory.
BATCH_ROWS = 1000
#: Paths of the tables that ``stored`` wrote in this process, by folder name.  Nothing else is ever deleted.
_written: dict[str, str] = {}
#: Folder names of the tables to delete at the end of the present ``scratch_tables`` block.
_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def prepare_workers() -> None:
    """Set the active session up for Python functions on texts.

    Batches get at most ``BATCH_ROWS`` rows, and workers on this machine find
    this library wherever the session was started.
    """
    spark = SparkSession.active()
    rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if not 0 < rows <= BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def one_by_one(batches: Iterator) -> Iterator:
    """The batches of a task; memory of those that are done goes back to the system.

    Otherwise a Python worker keeps it, also while it works for later stages.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """``df`` written to the shared folder and read back.

    This cuts the lineage with files that survive a lost executor, and gives
    Spark the table's true size, so it broadcasts the table only when it is small.
    With ``keep`` it outlives the ``scratch_tables`` block it is written in.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    folder = path.rsplit("/", 1)[-1]
    _written[folder] = path
    if not keep and _scratch.get() is not None:
        _scratch.get().append(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _delete(spark: SparkSession, folder: str) -> None:
    written = _written.pop(folder, None)
    if written is not None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` returned, once nothing will read it again; other tables stay."""
    for folder in {file.rsplit("/", 2)[-2] for file in table.inputFiles()}:
        _delete(table.sparkSession, folder)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables stored inside the block at its end, also when it fails, but for those stored with ``keep``."""
    outer = _scratch.set([])
    try:
        yield
    finally:
        for folder in _scratch.get():
            _delete(spark, folder)
        _scratch.reset(outer)


def key_runs(batches: Iterator[pd.DataFrame], keys: list[str], most: int | None = None) -> Iterator[pd.DataFrame]:
    """Sorted rows as one frame per key, cut after ``most`` rows."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(held):
            continue
        change = (held[keys] != held[keys].shift()).any(axis=1).to_numpy()
        starts = [*np.flatnonzero(change).tolist(), len(held)]
        for start, end in zip(starts, starts[1:]):
            while most and end - start > most:
                yield held[start:start + most]
                start += most
            if end < len(held):
                yield held[start:end]
        held = held[start:]
    if held is not None and len(held):
        yield held
