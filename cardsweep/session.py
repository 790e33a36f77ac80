"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI arithmetic (decimal overflow raises instead
# of silently becoming NULL), zone-free timestamps compared in UTC, adaptive
# execution with skew splitting for the hot client, checkpoint files removed
# by Spark once nothing refers to them, and no web UI.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cardsweep", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session with RECOMMENDED_CONF applied (``conf`` wins on conflicts)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def share_library(spark: SparkSession) -> None:
    """Let Python workers on this machine import this library, wherever the session was started."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without the setting gets a fresh private folder,
    which is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="cardsweep-ckpt-", dir="/tmp")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_root(spark: SparkSession, name: str) -> str:
    """A folder for a job's outputs that later sessions find again.

    It lies in the folder that ``spark.checkpoint.dir`` names, beside Spark's
    own checkpoints, which get a new subfolder in every session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return f"{(configured or checkpoint_root(spark)).rstrip('/')}/{name}"


def new_output(spark: SparkSession, name: str) -> str:
    """An output folder of its own for one run of a job that was given none."""
    return output_root(spark, f"runs/{name}-{uuid.uuid4().hex}")
