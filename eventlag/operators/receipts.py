"""Quarterly tax receipts: normalise the source tag, latest load wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.functions.columns import strip

OFFICIAL = "official_quarterly"


def receipt_candidates(receipts: DataFrame) -> DataFrame:
    """Rows with a value and a normalised (trimmed, lower-case) source."""
    return receipts.where(F.col("receipts_bn").isNotNull()).select(
        "area_code", "date", F.lower(strip("source")).alias("source"), "receipts_bn", "loaded_at"
    )


def latest_receipts(candidates: DataFrame) -> DataFrame:
    """One value per (area_code, date, source): latest loaded_at, then largest value.

    Exact repeats collapse naturally; the result keeps loaded_at so that a
    later load can be merged incrementally.
    """
    order = F.struct("loaded_at", "receipts_bn")
    return candidates.groupBy("area_code", "date", "source").agg(
        F.max_by(F.struct("receipts_bn", "loaded_at"), order).alias("w")
    ).select("area_code", "date", "source", "w.receipts_bn", "w.loaded_at")


def receipts_table(receipts: DataFrame) -> DataFrame:
    """The receipts table: area_code, date, source, receipts_bn."""
    return latest_receipts(receipt_candidates(receipts)).select(
        "area_code", "date", "source", "receipts_bn"
    )


def stage_by_source(receipts_tbl: DataFrame, source: str = OFFICIAL) -> DataFrame:
    """Rows of one normalised source: area_code, date, receipts_bn."""
    return receipts_tbl.where(F.col("source") == source).select("area_code", "date", "receipts_bn")
