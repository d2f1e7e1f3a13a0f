"""Export of the event table, one area at a time, behind checks.

An export is a CSV folder with committed versions. A new version holds the new
rows of areas that pass and the earlier rows of areas that don't, and replaces
the previous one when it is complete; readers never see a mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlag.sources.files import EventExport


def area_checks(events: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per area of the panel: ``area_code, n_rows, reason, exported``.

    ``reason`` is the first check that fails: ``no_events``, ``bad_key`` (a
    null or repeated name, peak date and lag) or ``bad_close`` (an index level
    of which no percent fall can be taken).
    """
    key = ["name", "peak_date", "lag"]
    missing = F.col("name").isNull() | F.col("peak_date").isNull() | F.col("lag").isNull()
    per_key = events.groupBy("area_code", *key).agg(F.count("*").alias("n"))
    found = per_key.groupBy("area_code").agg(F.sum("n").alias("n_rows"), F.bool_or(missing | (F.col("n") > 1)).alias("bad_key"))
    closes = panel.groupBy("area_code").agg(F.bool_or(~F.coalesce(F.col("index_close") > 0, F.lit(False))).alias("bad_close"))
    reason = F.when(F.col("n_rows").isNull(), "no_events").when(F.col("bad_key"), "bad_key").when(F.col("bad_close"), "bad_close")
    return closes.join(found, "area_code", "left").select(
        "area_code", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), reason.alias("reason"), reason.isNull().alias("exported")
    )


def export_passing(events: DataFrame, panel: DataFrame, export: EventExport) -> DataFrame:
    """Replace the exported rows of areas that pass their checks; returns the checks' report.

    Areas that fail keep what was exported before. An empty event table is an
    error, and nothing is written.
    """
    if events.isEmpty():
        raise RuntimeError("the event table is empty: the earlier export was left as it was")
    # Both are read several times, and must not change between the checks and the export.
    report = area_checks(events, panel).checkpoint()
    rows = events.join(report.where("exported"), "area_code", "left_semi")
    version = export.current_version()
    if version is not None:
        rows = rows.unionByName(export.read().join(report.where("not exported"), "area_code", "left_semi"))
    export.replace(rows, version)
    return report
