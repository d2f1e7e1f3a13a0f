"""Readable views of the event table: catalogue, rankings, deep-dive windows, grids.

Rankings are per-area windows over one row per event (a few dozen per area),
with full tie-breaks so every rank is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlag.functions.columns import month_label
from eventlag.operators.events import EVENT_COLUMNS, EVENT_KEY


def event_catalog(events: DataFrame) -> DataFrame:
    """One row per event with its driver and response columns."""
    return events.select(*EVENT_COLUMNS).dropDuplicates(EVENT_KEY)


def _by_drop() -> list:
    return [F.col("index_pct_drop").asc_nulls_last(), "index_start", "name", "peak_date"]


def catalog_report(catalog: DataFrame) -> DataFrame:
    """Renamed catalogue columns, months as yyyy-MM, ranked from the deepest drop per area."""
    w = Window.partitionBy("area_code").orderBy(*_by_drop())
    return catalog.select(
        "area_code",
        "name",
        "peak_date",
        month_label("index_start").alias("start_month"),
        month_label("index_trough").alias("trough_month"),
        F.col("index_pct_drop").alias("drop_pct"),
        F.col("index_duration").alias("duration_months"),
        month_label("unemp_event_start").alias("unemp_start_month"),
        month_label("unemp_peak_date").alias("unemp_peak_month"),
        F.col("unemp_lag_months").alias("unemp_lag"),
        month_label("tax_event_start").alias("tax_start_month"),
        month_label("tax_trough_date").alias("tax_trough_month"),
        F.col("tax_lag_months").alias("tax_lag"),
        F.row_number().over(w).alias("rank"),
    )


def top_downturns(catalog: DataFrame, k: int = 15) -> DataFrame:
    """The k deepest index drops per area, labelled 'yyyy-MM name'."""
    w = Window.partitionBy("area_code").orderBy(*_by_drop())
    ranked = catalog.select(
        "area_code", "name", "peak_date", "index_start", "index_pct_drop", F.row_number().over(w).alias("rank")
    ).where(F.col("rank") <= k)
    return ranked.select(
        "area_code",
        "rank",
        "name",
        "peak_date",
        F.concat_ws(" ", month_label("index_start"), F.col("name")).alias("label"),
        "index_pct_drop",
    )


def lag_vs_magnitude(catalog: DataFrame) -> DataFrame:
    """Events with an onset per response, ordered by onset lag, with |drop| and start year."""
    parts = [
        catalog.select(
            "area_code",
            F.lit(r).alias("response"),
            "name",
            "peak_date",
            F.col(f"{r}_lag_months").alias("lag_months"),
            F.abs("index_pct_drop").alias("abs_drop"),
            F.year("index_start").alias("start_year"),
            "index_start",
        )
        for r in ("unemp", "tax")
    ]
    long = parts[0].unionByName(parts[1]).where(F.col("lag_months").isNotNull())
    w = Window.partitionBy("area_code", "response").orderBy("lag_months", "index_start", "name", "peak_date")
    return long.select(
        "area_code", "response", "name", "peak_date", "lag_months", "abs_drop", "start_year",
        F.row_number().over(w).alias("rank"),
    )


def order_events(events: DataFrame) -> DataFrame:
    """Each area's events in time order and by how many lags were observed."""
    per = events.groupBy(*EVENT_KEY).agg(
        F.count(F.lit(1)).alias("n_lags"), F.min("index_start").alias("index_start")
    )
    by_time = Window.partitionBy("area_code").orderBy("index_start", "name", "peak_date")
    by_lags = Window.partitionBy("area_code").orderBy(F.desc("n_lags"), "index_start", "name", "peak_date")
    return per.select(
        *EVENT_KEY,
        "n_lags",
        F.row_number().over(by_time).alias("time_rank"),
        F.row_number().over(by_lags).alias("lag_count_rank"),
    )


def event_window(catalog: DataFrame, panel: DataFrame, before: int = 6, after: int = 24) -> DataFrame:
    """Panel months from ``before`` months before to ``after`` after each anchor.

    Each event is expanded to its bounded list of offsets and equi-joined to
    the panel on (area_code, date); a missing panel month gives no row.
    """
    offs = catalog.select(
        *EVENT_KEY,
        "index_start",
        "unemp_event_start",
        "tax_event_start",
        F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("offset"),
    ).withColumn("date", F.add_months("index_start", F.col("offset")))
    p = panel.select("area_code", "date", "index_close", "rate", "tax_revenue_monthly")
    return offs.join(p, ["area_code", "date"]).select(
        *EVENT_KEY, "offset", "date", "index_close", "rate", "tax_revenue_monthly",
        "unemp_event_start", "tax_event_start",
    )


def event_lag_grid(events: DataFrame) -> DataFrame:
    """Each event's changes on every lag observed in its area, null where it lacks one.

    The area's lag set has at most one entry per lag of the horizon, so the
    grid is bounded by events x horizon.
    """
    lags = events.select("area_code", "lag").distinct()
    keys = events.select(*EVENT_KEY).distinct()
    grid = keys.join(lags, "area_code")
    vals = events.select(*EVENT_KEY, "lag", "unemp_change", "tax_change")
    return grid.join(vals, [*EVENT_KEY, "lag"], "left").select(
        *EVENT_KEY, "lag", "unemp_change", "tax_change"
    )
