"""Versioned Parquet tables with upsert and full replacement.

Plain Parquet has no MERGE, and a job must never overwrite the files it is
reading. A table here is a folder with immutable version folders under
``data/`` and a commit log under ``_commits/`` (one JSON line per committed
version, appended through Spark's own atomic job commit). A write first
writes a complete new version and only then appends its commit, so:

* readers see the latest committed version, never a half-written one;
* a job stopped at any point leaves the previous version current, and
  rerunning it produces the same table;
* nothing is ever deleted or overwritten in place.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "version STRING, committed_at TIMESTAMP"


def _new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


class ConcurrentWrite(RuntimeError):
    """Another writer committed to the table since it was read."""


class VersionedTable:
    """A table folder holding committed Parquet versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _version_path(self, version: str) -> str:
        return f"{self.root}/data/{version}"

    def current_version(self) -> str | None:
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self._commits)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = log.agg(F.max("version").alias("v")).collect()[0]
        return row["v"]

    def read(self, version: str | None = None) -> DataFrame | None:
        """A committed version, by default the latest; None when nothing is committed."""
        v = version or self.current_version()
        return None if v is None else self._load(self._version_path(v))

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def replace(self, df: DataFrame, follows: str | None = None) -> DataFrame:
        """Commit ``df`` as the whole new content; returns the committed table.

        ``follows`` names the version ``df`` was derived from. When another
        writer committed meanwhile, its rows would be lost: nothing is
        committed then, and the caller should start again.
        """
        version = _new_version()
        path = self._version_path(version)
        self._save(df, path)
        if follows is not None and self.current_version() != follows:
            raise ConcurrentWrite(f"{self.root} changed while version {version} was written")
        commit = self.spark.createDataFrame([(version,)], "version STRING").select(
            "version", F.current_timestamp().alias("committed_at")
        )
        commit.coalesce(1).write.mode("append").json(self._commits)
        return self._load(path)

    def upsert(self, new: DataFrame, key: Sequence[str]) -> DataFrame:
        """Rows of ``new`` replace rows with the same key; other rows are kept.

        One shuffle on the key: both sides are tagged, and per key the row
        from ``new`` wins. ``new`` must hold at most one row per key.
        """
        version = self.current_version()
        if version is None:
            return self.replace(new)
        current = self._load(self._version_path(version))
        rest = [c for c in new.columns if c not in key]
        both = current.select(*new.columns).withColumn("_src", F.lit(0)).unionByName(
            new.withColumn("_src", F.lit(1))
        )
        merged = both.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("_src")).alias("_w"))
        return self.replace(merged.select(*key, *[F.col(f"_w.{c}").alias(c) for c in rest]).select(*new.columns), version)
