"""Event study over the monthly panel: driver events, response onsets, baselines, lags.

An event is identified by (area_code, name, peak_date): two episodes may take
the same name, and the peak date keeps them apart.

Per-event work needs the area's whole monthly series (onset detection
restarts at the event's anchor and scans forward). Each area's panel is
collected once into a date-sorted array (``area_series``), bounded by the
calendar, and joined to its events on ``area_code``; onsets, baselines and
lag responses are then evaluated per event row from that array, with no
further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlag.functions.columns import months_between_calendar
from eventlag.operators import episodes as ep
from eventlag.session import spread

EVENT_KEY = ["area_code", "name", "peak_date"]
HORIZON = 23
MAX_ONSET_LAG = 22
BASELINE_MONTHS = 6
TAX_FALL = -7.5
TAX_RECOVERY = 5.0
TAX_MARGIN = 1.6


def area_series(panel: DataFrame) -> DataFrame:
    """One row per area: ``series`` = date-sorted array of its panel months."""
    row = F.struct("date", "index_close", "rate", "tax_revenue_monthly")
    return panel.groupBy("area_code").agg(F.sort_array(F.collect_list(row)).alias("series"))


def driver_events(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Index downturn events per area: detected episodes and backfilled named periods.

    Detected: peak_date = episode start, trough = earliest least close in
    the episode, pct_drop (2 decimals, half-even), calendar months from peak
    to trough, and name and anchor from the overlap labels. Backfilled: named
    periods no detected episode of the area took.
    """
    keys = ["area_code"]
    pts = ep.collect_points(panel, keys, "date", "index_close")
    eps = pts.select(*keys, "points", F.inline(ep.fall_scan(F.col("points"))))
    peak = ep.extreme_in(F.col("points"), F.col("start_date"), F.col("start_date"), "up")
    trough = ep.extreme_in(F.col("points"), F.col("start_date"), F.col("end_date"), "down")
    detected = eps.select(
        *keys,
        "start_date",
        "end_date",
        trough["d"].alias("trough_date"),
        F.bround(F.try_divide(trough["v"] - peak["v"], peak["v"]) * 100, 2).alias("pct_drop"),
        months_between_calendar(F.col("start_date"), trough["d"]).alias("duration_months"),
    )
    labels = ep.label_episodes(detected.select(*keys, "start_date", "end_date"), periods, keys)
    named = detected.join(labels.select(*keys, "start_date", "name", "anchor_date"), [*keys, "start_date"])
    detected_events = named.select(
        *keys,
        "name",
        F.col("start_date").alias("peak_date"),
        "anchor_date",
        "trough_date",
        "pct_drop",
        "duration_months",
    )
    backfilled = ep.backfill_named_periods(panel, labels, periods, keys, "date", "index_close").select(
        *keys, "name", "peak_date", "anchor_date", "trough_date", "pct_drop", "duration_months"
    )
    return detected_events.unionByName(backfilled)


def _rate_points(since: Column) -> Column:
    return ep.points_of(F.col("series"), "date", "rate", since)


def _tax_points(since: Column) -> Column:
    return ep.points_of(F.col("series"), "date", "tax_revenue_monthly", since)


def _onset(df: DataFrame, scan: Column, direction: str, prefix: str) -> DataFrame:
    """Add ``{prefix}_onset_date``, ``{prefix}_extreme_date`` and ``{prefix}_lag_months``.

    ``df`` carries the scanned points as ``_pts``.
    The fold runs once per row into its own column; later expressions only
    refer to that column, so the scan is never repeated inside another
    higher-order function.
    """
    staged = df.select("*", scan.alias("_eps")).withColumn(
        "_first", F.try_element_at(F.col("_eps"), F.lit(1))
    )
    anchor = F.col("anchor_date")
    lag = months_between_calendar(anchor, F.col("_first.start_date"))
    ok = F.col("_first").isNotNull() & (lag <= MAX_ONSET_LAG)
    ext = ep.extreme_in(F.col("_pts"), F.col("_first.start_date"), F.col("_first.end_date"), direction)
    return staged.select(
        *[c for c in df.columns],
        F.when(ok, F.col("_first.start_date")).alias(f"{prefix}_onset_date"),
        F.when(ok, ext["d"]).alias(f"{prefix}_extreme_date"),
        F.when(ok, lag).alias(f"{prefix}_lag_months"),
    )


def with_rise_onset(df: DataFrame, rise: ep.Num = ep.RISE, prefix: str = "rise") -> DataFrame:
    """First labour-market rise at or after each row's anchor_date (rows carry ``series``).

    All three outputs are null when there is no episode or it starts more
    than 22 months after the anchor.
    """
    pts = _rate_points(F.col("anchor_date"))
    scan = ep.rise_scan(F.col("_pts"), rise, ep.RISE_RECOVERY, ep.RISE_MARGIN, ep.CONFIRM)
    staged = df.select("*", pts.alias("_pts"))
    out = _onset(staged, scan, "up", prefix)
    return out.drop("_pts")


def with_fall_onset(df: DataFrame, prefix: str = "fall") -> DataFrame:
    """First monthly tax-revenue fall at or after each row's anchor_date."""
    pts = _tax_points(F.col("anchor_date"))
    scan = ep.fall_scan(F.col("_pts"), TAX_FALL, TAX_RECOVERY, TAX_MARGIN)
    staged = df.select("*", pts.alias("_pts"))
    out = _onset(staged, scan, "down", prefix)
    return out.drop("_pts")


def with_series(events: DataFrame, series: DataFrame) -> DataFrame:
    """Attach each event's area series (one shuffle on area_code).

    The joined rows are then spread over all task slots, since each runs two
    scans over its area's months.
    """
    return spread(events.join(series, "area_code"), "area_code", "peak_date")


def first_rise_after(events_series: DataFrame) -> DataFrame:
    """First labour-market rise after each event's anchor."""
    return with_rise_onset(events_series).select(
        *EVENT_KEY,
        F.col("rise_onset_date").alias("onset_date"),
        F.col("rise_extreme_date").alias("rate_peak_date"),
        F.col("rise_lag_months").alias("lag_months"),
    )


def first_fall_after(events_series: DataFrame) -> DataFrame:
    """First tax-revenue fall after each event's anchor."""
    return with_fall_onset(events_series).select(
        *EVENT_KEY,
        F.col("fall_onset_date").alias("onset_date"),
        F.col("fall_extreme_date").alias("trough_date"),
        F.col("fall_lag_months").alias("lag_months"),
    )


def _window_mean(series: Column, field: str, lo: Column, hi: Column) -> Column:
    """Mean of non-null ``field`` over series rows with lo <= date < hi; null if none."""
    vals = F.transform(
        F.filter(series, lambda x: (x["date"] >= lo) & (x["date"] < hi) & x[field].isNotNull()),
        lambda x: x[field],
    )
    total = F.aggregate(vals, F.lit(0.0), lambda a, v: a + v)
    return F.when(F.size(vals) > 0, total / F.size(vals))


def baselines(events_series: DataFrame, months: int = BASELINE_MONTHS) -> DataFrame:
    """Mean rate and monthly tax over [anchor - months, anchor), nulls skipped."""
    out = with_baselines(events_series, months)
    return out.select(*EVENT_KEY, "anchor_date", "rate_baseline", "tax_baseline")


def with_baselines(events_series: DataFrame, months: int | Column = BASELINE_MONTHS) -> DataFrame:
    """Add each event's ``rate_baseline`` and ``tax_baseline``."""
    anchor = F.col("anchor_date")
    lo = F.add_months(anchor, -months)
    series = F.col("series")
    return events_series.select(
        "*",
        _window_mean(series, "rate", lo, anchor).alias("rate_baseline"),
        _window_mean(series, "tax_revenue_monthly", lo, anchor).alias("tax_baseline"),
    )


def _explode_lags(with_base: DataFrame, horizon: int) -> DataFrame:
    """One row per lag 1..horizon whose month is in the area's panel, with both changes.

    The months after the anchor are cut out of the series once, and each gives
    its own lag. The series array is dropped before exploding, so it is never
    copied per lag.
    """
    anchor, rb, tb = F.col("anchor_date"), F.col("rate_baseline"), F.col("tax_baseline")

    def response(row: Column) -> Column:
        return F.struct(
            months_between_calendar(anchor, row["date"]).alias("lag"),
            (row["rate"] - rb).alias("unemp_change"),
            F.when(tb > 0, (row["tax_revenue_monthly"] - tb) / tb * 100).alias("tax_change"),
        )

    after = F.filter(F.col("series"), lambda x: (x["date"] > anchor) & (x["date"] <= F.add_months(anchor, horizon)))
    keep = [c for c in with_base.columns if c != "series"]
    return with_base.select(*keep, F.inline(F.transform(after, response)))


def lag_responses(
    events_series: DataFrame, horizon: int = HORIZON, months: int | Column = BASELINE_MONTHS, keep: Sequence[str] = ()
) -> DataFrame:
    """Change of each response from its baseline at lags 1..horizon after the anchor.

    A lag with no panel month gives no row. unemp_change is in points;
    tax_change in percent of a positive baseline.
    """
    out = _explode_lags(with_baselines(events_series, months), horizon)
    return out.select(*EVENT_KEY, *keep, "lag", "unemp_change", "tax_change")


def build_events(events: DataFrame, series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The event x lag table: driver event columns, response onsets and per-lag changes.

    Onsets, baselines and lag rows are all computed from the event's row after
    one join to its area series, so the table needs no join back to events.
    """
    es = with_series(events, series)
    per_event = with_fall_onset(with_rise_onset(es))
    out = _explode_lags(with_baselines(per_event, BASELINE_MONTHS), horizon)
    return out.select(
        *EVENT_KEY,
        F.col("anchor_date").alias("index_start"),
        F.col("trough_date").alias("index_trough"),
        F.col("pct_drop").alias("index_pct_drop"),
        F.col("duration_months").alias("index_duration"),
        F.col("rise_onset_date").alias("unemp_event_start"),
        F.col("rise_extreme_date").alias("unemp_peak_date"),
        F.col("rise_lag_months").alias("unemp_lag_months"),
        F.col("fall_onset_date").alias("tax_event_start"),
        F.col("fall_extreme_date").alias("tax_trough_date"),
        F.col("fall_lag_months").alias("tax_lag_months"),
        "lag",
        "unemp_change",
        "tax_change",
    )


BUILD_EVENTS_COLUMNS = [
    "area_code",
    "name",
    "peak_date",
    "index_start",
    "index_trough",
    "index_pct_drop",
    "index_duration",
    "unemp_event_start",
    "unemp_peak_date",
    "unemp_lag_months",
    "tax_event_start",
    "tax_trough_date",
    "tax_lag_months",
    "lag",
    "unemp_change",
    "tax_change",
]

EVENT_COLUMNS = BUILD_EVENTS_COLUMNS[:13]


def onset_sensitivity(events_series: DataFrame, thresholds: list[float]) -> DataFrame:
    """Labour-market onset lag of each event under several rise thresholds."""
    th = events_series.select(
        "*", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("rise_threshold")
    )
    out = with_rise_onset(th, F.col("rise_threshold"))
    return out.select(*EVENT_KEY, "rise_threshold", F.col("rise_lag_months").alias("lag_months"))
