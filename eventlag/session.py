"""Session helpers: a configured SparkSession and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Monthly rows that one task sorts or joins on average, and how many are left as they are.
ROWS_PER_TASK, FEW_ROWS = 50_000, 200_000


def build_session(app_name: str = "eventlag", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with adaptive execution on and the UI off."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Taken from ``spark.checkpoint.dir`` (the cluster's shared checkpoint
    folder); jobs that write need it to be set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return d.rstrip("/")


def output_root(spark: SparkSession, data_dir: str) -> str:
    """Folder for the tables a job derives from one landing folder.

    Keyed by the landing folder, so outputs of different inputs never mix.
    """
    # A URI names one place as it stands; a plain path depends on the working directory.
    location = data_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", data_dir) else os.path.abspath(data_dir)
    tag = hashlib.sha1(location.encode()).hexdigest()[:12]
    return f"{workspace(spark)}/eventlag/{os.path.basename(os.path.normpath(data_dir))}-{tag}"


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition rows that feed a CPU-heavy per-row scan over all task slots.

    Such rows are few and small (one per series or per event, carrying an
    array of monthly points), so adaptive execution would coalesce them by
    byte size into one or two tasks and run every scan serially. An explicit
    partition count is kept as given. The count is the cluster's default
    parallelism, so it follows the cluster's size, not the data's.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *cols)


def by_rows(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Hash-partition ``df``, which has about ``rows`` rows, so that tasks have ``ROWS_PER_TASK`` of them.

    Monthly rows shrink to a few bytes in a shuffle. Adaptive execution goes
    by these bytes and would give one task millions of rows, which take many
    times that memory when sorted. Up to ``FEW_ROWS`` are left as they are.
    """
    return df if rows <= FEW_ROWS else df.repartition(-(-rows // ROWS_PER_TASK), *cols)
